-- Views per price band and top-level category with the band ordinal.
-- DuckDB SQL over the store tables registered as views under their names.
-- NaN is found on the text form: DuckDB folds isnan() on a Parquet column away using column statistics.
WITH cleaned AS (
    SELECT DISTINCT event_time, event_type, category_code, brand, price
    FROM store_events
    WHERE event_time IS NOT NULL AND event_type IS NOT NULL AND product_id IS NOT NULL
      AND category_id IS NOT NULL AND category_code IS NOT NULL AND brand IS NOT NULL
      AND price IS NOT NULL AND NOT lower(CAST(price AS VARCHAR)) IN ('nan', '-nan') AND user_id IS NOT NULL AND user_session IS NOT NULL
),
banded AS (
    SELECT CASE WHEN price IS NULL OR lower(CAST(price AS VARCHAR)) IN ('nan', '-nan') THEN NULL
         WHEN price <= 20 THEN '0-20' WHEN price <= 50 THEN '21-50' WHEN price <= 100 THEN '51-100'
         WHEN price <= 200 THEN '101-200' WHEN price <= 500 THEN '201-500' ELSE '500+' END AS price_range,
           split_part(category_code, '.', 1) AS top_level_category, event_type
    FROM cleaned WHERE event_type IN ('view', 'cart')
),
counts AS (
    SELECT price_range, top_level_category, CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS views, CAST(count(*) FILTER (WHERE event_type = 'cart') AS BIGINT) AS carts
    FROM banded GROUP BY price_range, top_level_category
),
price_conversion AS (
    SELECT price_range, top_level_category, views, carts,
           CASE WHEN views > 0 THEN CAST(carts AS DOUBLE) / CAST(views AS DOUBLE) ELSE 0.0 END AS conversion_rate
    FROM counts
),
with_error AS (
    SELECT *, CASE WHEN views = 0 THEN 0.0 WHEN conversion_rate > 1 THEN NULL
                   ELSE sqrt(conversion_rate * (1.0 - conversion_rate) / CAST(views AS DOUBLE)) END AS margin_of_error
    FROM price_conversion
)
SELECT CAST(list_position(['0-20', '21-50', '51-100', '101-200', '201-500', '500+'], price_range) AS BIGINT) AS band_order, price_range, top_level_category, views
FROM with_error ORDER BY band_order, top_level_category
