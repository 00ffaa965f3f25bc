-- Each purchase with the buyer's latest view of the product at or before it.
-- DuckDB SQL over the store tables registered as views under their names.
-- NaN is found on the text form: DuckDB folds isnan() on a Parquet column away using column statistics.
WITH views AS (
    SELECT user_id, product_id, event_time, min(price) AS price
    FROM store_events
    WHERE event_type = 'view' AND NOT lower(CAST(price AS VARCHAR)) IN ('nan', '-nan')
    GROUP BY ALL
),
purchases AS (
    SELECT DISTINCT user_id, product_id, event_time, price
    FROM store_events
    WHERE event_type = 'purchase' AND NOT lower(CAST(price AS VARCHAR)) IN ('nan', '-nan')
)
SELECT p.user_id, p.product_id, p.event_time AS purchase_time, p.price AS purchase_price,
       v.event_time AS view_time, v.price AS view_price, p.price - v.price AS price_change
FROM purchases AS p ASOF LEFT JOIN views AS v
  ON p.user_id = v.user_id AND p.product_id = v.product_id AND p.event_time >= v.event_time
