-- Products in the cart of a visit that ended at least a day before the latest event, and not purchased there since.
-- DuckDB SQL over the store tables registered as views under their names.
WITH gaps AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS gap
    FROM store_events
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE gap >= INTERVAL 24 HOURS) OVER (PARTITION BY user_id ORDER BY event_time) AS visit
    FROM gaps
),
visits AS (
    SELECT user_id, visit, max(event_time) AS idle_since
    FROM numbered
    GROUP BY ALL
    HAVING max(event_time) + INTERVAL 24 HOURS <= (SELECT max(event_time) FROM store_events)
),
carts AS (
    SELECT user_id, visit, product_id, max(event_time) AS cart_time
    FROM numbered WHERE event_type = 'cart' GROUP BY ALL
)
SELECT user_id, idle_since, product_id, cart_time
FROM carts JOIN visits USING (user_id, visit)
WHERE NOT EXISTS (
    SELECT 1 FROM numbered AS n
    WHERE n.user_id = carts.user_id AND n.visit = carts.visit AND n.product_id = carts.product_id
      AND n.event_type = 'purchase' AND n.event_time >= carts.cart_time
)
