WITH s AS (SELECT DISTINCT event_time, event_type, category_code, brand, price FROM store_events WHERE event_time IS NOT NULL AND event_type IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND category_code IS NOT NULL AND brand IS NOT NULL AND price IS NOT NULL AND user_id IS NOT NULL AND user_session IS NOT NULL AND CAST(price AS VARCHAR) <> 'nan'),
f AS (
  SELECT DISTINCT CAST(strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') AS TIMESTAMP) AS event_time, event_type, category_code, brand, price
  FROM foreign_clean_events
  WHERE event_time IS NOT NULL AND event_type IS NOT NULL AND category_code IS NOT NULL AND brand IS NOT NULL AND price IS NOT NULL
)
SELECT event_time, event_type, category_code, brand, price,
  CASE WHEN count(*) = 2 THEN 'both' WHEN min(source) = 'store' THEN 'store' ELSE 'foreign' END AS source
FROM (SELECT *, 'store' AS source FROM (SELECT CAST(event_time AS TIMESTAMP) AS event_time, * EXCLUDE (event_time) FROM s) UNION ALL SELECT *, 'foreign' FROM f)
GROUP BY event_time, event_type, category_code, brand, price
