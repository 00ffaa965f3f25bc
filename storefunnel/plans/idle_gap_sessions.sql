-- Visits divided by half an hour without events, and how far each went.
-- DuckDB SQL over the store tables registered as views under their names.
WITH rows AS (
    SELECT DISTINCT event_time, event_type, product_id, category_id, category_code, brand, price, user_id FROM store_events
),
gaps AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS gap FROM rows
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE gap >= INTERVAL 30 MINUTES) OVER (PARTITION BY user_id ORDER BY event_time) AS visit FROM gaps
),
viewed AS (
    SELECT *, min(event_time) FILTER (WHERE event_type = 'view') OVER (PARTITION BY user_id, visit) AS viewed_at FROM numbered
),
carted AS (
    SELECT *, min(event_time) FILTER (WHERE event_type = 'cart' AND event_time >= viewed_at) OVER (PARTITION BY user_id, visit) AS carted_at
    FROM viewed
)
SELECT user_id, min(event_time) AS visit_start, max(event_time) AS visit_end,
       count(*) AS events,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       bool_or(carted_at IS NOT NULL) AS carted,
       coalesce(bool_or(event_type = 'purchase' AND event_time >= carted_at), false) AS purchased
FROM carted
GROUP BY user_id, visit
