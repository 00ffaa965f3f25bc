-- Missing, NaN and distinct values per raw column.
-- DuckDB SQL over the store tables registered as views under their names.
-- NaN is found on the text form: DuckDB folds isnan() on a Parquet column away using column statistics.
WITH totals AS (SELECT CAST(count(*) AS BIGINT) AS n FROM store_events)
SELECT 'event_time' AS column_name, CAST(count(*) FILTER (WHERE event_time IS NULL) AS BIGINT) AS null_count,
       CAST(0 AS BIGINT) AS nan_count,
       CAST(count(DISTINCT event_time) AS BIGINT) AS distinct_count, (SELECT n FROM totals) AS total_rows
FROM store_events
UNION ALL
SELECT 'event_type' AS column_name, CAST(count(*) FILTER (WHERE event_type IS NULL) AS BIGINT) AS null_count,
       CAST(0 AS BIGINT) AS nan_count,
       CAST(count(DISTINCT event_type) AS BIGINT) AS distinct_count, (SELECT n FROM totals) AS total_rows
FROM store_events
UNION ALL
SELECT 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_count,
       CAST(0 AS BIGINT) AS nan_count,
       CAST(count(DISTINCT product_id) AS BIGINT) AS distinct_count, (SELECT n FROM totals) AS total_rows
FROM store_events
UNION ALL
SELECT 'category_id' AS column_name, CAST(count(*) FILTER (WHERE category_id IS NULL) AS BIGINT) AS null_count,
       CAST(0 AS BIGINT) AS nan_count,
       CAST(count(DISTINCT category_id) AS BIGINT) AS distinct_count, (SELECT n FROM totals) AS total_rows
FROM store_events
UNION ALL
SELECT 'category_code' AS column_name, CAST(count(*) FILTER (WHERE category_code IS NULL) AS BIGINT) AS null_count,
       CAST(0 AS BIGINT) AS nan_count,
       CAST(count(DISTINCT category_code) AS BIGINT) AS distinct_count, (SELECT n FROM totals) AS total_rows
FROM store_events
UNION ALL
SELECT 'brand' AS column_name, CAST(count(*) FILTER (WHERE brand IS NULL) AS BIGINT) AS null_count,
       CAST(0 AS BIGINT) AS nan_count,
       CAST(count(DISTINCT brand) AS BIGINT) AS distinct_count, (SELECT n FROM totals) AS total_rows
FROM store_events
UNION ALL
SELECT 'price' AS column_name, CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE lower(CAST(price AS VARCHAR)) IN ('nan', '-nan')) AS BIGINT) AS nan_count,
       CAST(count(DISTINCT price) AS BIGINT) AS distinct_count, (SELECT n FROM totals) AS total_rows
FROM store_events
UNION ALL
SELECT 'user_id' AS column_name, CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS null_count,
       CAST(0 AS BIGINT) AS nan_count,
       CAST(count(DISTINCT user_id) AS BIGINT) AS distinct_count, (SELECT n FROM totals) AS total_rows
FROM store_events
UNION ALL
SELECT 'user_session' AS column_name, CAST(count(*) FILTER (WHERE user_session IS NULL) AS BIGINT) AS null_count,
       CAST(0 AS BIGINT) AS nan_count,
       CAST(count(DISTINCT user_session) AS BIGINT) AS distinct_count, (SELECT n FROM totals) AS total_rows
FROM store_events
