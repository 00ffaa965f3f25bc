-- Events of every type, views, carts and purchases per UTC day, price band, category code and brand.
-- DuckDB SQL over the store tables registered as views under their names.
-- NaN is found on the text form: DuckDB folds isnan() on a Parquet column away using column statistics.
WITH cleaned AS (
    SELECT DISTINCT event_time, event_type, category_code, brand, price
    FROM store_events
    WHERE event_time IS NOT NULL AND event_type IS NOT NULL AND product_id IS NOT NULL
      AND category_id IS NOT NULL AND category_code IS NOT NULL AND brand IS NOT NULL
      AND price IS NOT NULL AND NOT lower(CAST(price AS VARCHAR)) IN ('nan', '-nan')
      AND user_id IS NOT NULL AND user_session IS NOT NULL
)
SELECT
    CAST(timezone('UTC', event_time) AS DATE) AS event_date,
    CASE WHEN price <= 20 THEN '0-20' WHEN price <= 50 THEN '21-50' WHEN price <= 100 THEN '51-100'
         WHEN price <= 200 THEN '101-200' WHEN price <= 500 THEN '201-500' ELSE '500+' END AS price_range,
    category_code,
    brand,
    count(*) AS events,
    count(*) FILTER (WHERE event_type = 'view') AS views,
    count(*) FILTER (WHERE event_type = 'cart') AS carts,
    count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM cleaned
GROUP BY ALL
