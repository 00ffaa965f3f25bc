-- Views plus purchases per brand and top-level category.
-- DuckDB SQL over the store tables registered as views under their names.
-- NaN is found on the text form: DuckDB folds isnan() on a Parquet column away using column statistics.
WITH cleaned AS (
    SELECT DISTINCT event_time, event_type, category_code, brand, price
    FROM store_events
    WHERE event_time IS NOT NULL AND event_type IS NOT NULL AND product_id IS NOT NULL
      AND category_id IS NOT NULL AND category_code IS NOT NULL AND brand IS NOT NULL
      AND price IS NOT NULL AND NOT lower(CAST(price AS VARCHAR)) IN ('nan', '-nan') AND user_id IS NOT NULL AND user_session IS NOT NULL
),
engagement AS (
    SELECT brand, split_part(category_code, '.', 1) AS top_level_category,
           CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS views, CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases,
           CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) + CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS total_engagement
    FROM cleaned WHERE event_type IN ('view', 'purchase') GROUP BY 1, 2
)
SELECT * FROM engagement
