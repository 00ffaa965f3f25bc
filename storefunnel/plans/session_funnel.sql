WITH e AS (
  SELECT user_session AS s, split_part(category_code, '.', 1) AS c, event_type AS k, event_time AS t
  FROM store_events WHERE event_time IS NOT NULL AND event_type IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND category_code IS NOT NULL AND brand IS NOT NULL AND price IS NOT NULL AND user_id IS NOT NULL AND user_session IS NOT NULL AND CAST(price AS VARCHAR) <> 'nan'
), v AS (SELECT s, c, min(t) AS t FROM e WHERE k = 'view' GROUP BY ALL),
a AS (SELECT e.s, e.c, min(e.t) AS t FROM e JOIN v ON e.s = v.s AND e.c = v.c AND e.t >= v.t WHERE k = 'cart' GROUP BY ALL),
p AS (SELECT DISTINCT e.s, e.c FROM e JOIN a ON e.s = a.s AND e.c = a.c AND e.t >= a.t WHERE k = 'purchase')
SELECT v.c AS top_level_category, count(*) AS view_sessions, count(a.s) AS cart_sessions, count(p.s) AS purchase_sessions,
  count(a.s) / count(*) AS cart_rate, count(p.s) / count(*) AS purchase_rate
FROM v LEFT JOIN a ON v.s = a.s AND v.c = a.c LEFT JOIN p ON v.s = p.s AND v.c = p.c GROUP BY v.c
