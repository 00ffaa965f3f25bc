WITH v AS (SELECT DISTINCT user_session AS s, product_id AS p FROM store_events WHERE event_type = 'view' AND user_session IS NOT NULL),
n AS (SELECT a.p AS product_id, b.p AS other_product_id, count(*) AS sessions_together FROM v a JOIN v b ON a.s = b.s AND a.p <> b.p GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY sessions_together DESC, other_product_id) AS match_rank FROM n)
SELECT product_id, match_rank, other_product_id, sessions_together FROM r WHERE match_rank <= 5
