-- Signed cart abandonment per brand with carts.
-- DuckDB SQL over the store tables registered as views under their names.
-- NaN is found on the text form: DuckDB folds isnan() on a Parquet column away using column statistics.
WITH cleaned AS (
    SELECT DISTINCT event_time, event_type, category_code, brand, price
    FROM store_events
    WHERE event_time IS NOT NULL AND event_type IS NOT NULL AND product_id IS NOT NULL
      AND category_id IS NOT NULL AND category_code IS NOT NULL AND brand IS NOT NULL
      AND price IS NOT NULL AND NOT lower(CAST(price AS VARCHAR)) IN ('nan', '-nan') AND user_id IS NOT NULL AND user_session IS NOT NULL
),
counts AS (
    SELECT brand, CAST(count(*) FILTER (WHERE event_type = 'cart') AS BIGINT) AS carts, CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases
    FROM cleaned WHERE brand IS NOT NULL GROUP BY brand
)
SELECT brand, carts, purchases, CAST(carts - purchases AS DOUBLE) / CAST(carts AS DOUBLE) AS cart_abandonment_rate
FROM counts WHERE carts > 0
