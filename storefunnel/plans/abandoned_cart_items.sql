WITH c AS (
  SELECT user_id, user_session, product_id, max(event_time) AS t FROM store_events
  WHERE event_type = 'cart' AND user_session IS NOT NULL GROUP BY ALL
)
SELECT user_id, user_session, product_id, t AS last_cart_time,
  (SELECT max(price) FROM store_events e WHERE e.user_id = c.user_id AND e.user_session = c.user_session AND e.product_id = c.product_id
     AND e.event_type = 'cart' AND e.event_time = c.t AND CAST(e.price AS VARCHAR) <> 'nan') AS price
FROM c WHERE NOT EXISTS (
  SELECT 1 FROM store_events e WHERE e.user_id = c.user_id AND e.user_session = c.user_session AND e.product_id = c.product_id
    AND e.event_type = 'purchase' AND e.event_time >= c.t)
