-- Every funnel count and rate per category code.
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
    SELECT category_code, CAST(count(*) AS BIGINT) AS events, CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS views, CAST(count(*) FILTER (WHERE event_type = 'cart') AS BIGINT) AS carts,
           CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases
    FROM cleaned WHERE category_code IS NOT NULL GROUP BY category_code
)
SELECT category_code, events, views, carts, purchases,
       CAST(purchases AS DOUBLE) / NULLIF(CAST(views AS DOUBLE), 0) AS purchase_per_view,
       100.0::DOUBLE * CAST(purchases AS DOUBLE) / CAST(events AS DOUBLE) AS purchase_share_pct,
       100.0::DOUBLE * CAST(carts - purchases AS DOUBLE) / NULLIF(CAST(carts AS DOUBLE), 0) AS cart_abandonment_pct
FROM counts
