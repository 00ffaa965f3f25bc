-- Rows kept by each cleaning step.
-- DuckDB SQL over the store tables registered as views under their names.
-- NaN is found on the text form: DuckDB folds isnan() on a Parquet column away using column statistics.
WITH cleaned AS (
    SELECT DISTINCT event_time, event_type, category_code, brand, price
    FROM store_events
    WHERE event_time IS NOT NULL AND event_type IS NOT NULL AND product_id IS NOT NULL
      AND category_id IS NOT NULL AND category_code IS NOT NULL AND brand IS NOT NULL
      AND price IS NOT NULL AND NOT lower(CAST(price AS VARCHAR)) IN ('nan', '-nan') AND user_id IS NOT NULL AND user_session IS NOT NULL
),
uniq AS (SELECT DISTINCT * FROM store_events),
complete AS (
    SELECT * FROM store_events
    WHERE event_time IS NOT NULL AND event_type IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND category_code IS NOT NULL AND brand IS NOT NULL AND price IS NOT NULL AND user_id IS NOT NULL AND user_session IS NOT NULL AND NOT lower(CAST(price AS VARCHAR)) IN ('nan', '-nan')
)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM store_events) AS total_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM uniq) AS distinct_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM complete) AS complete_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM complete)) AS complete_distinct_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM cleaned) AS cleaned_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM complete))
           - (SELECT CAST(count(*) AS BIGINT) FROM cleaned) AS merged_rows
