WITH e AS (SELECT DISTINCT event_time, event_type, category_code, brand, price FROM store_events WHERE event_time IS NOT NULL AND event_type IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND category_code IS NOT NULL AND brand IS NOT NULL AND price IS NOT NULL AND user_id IS NOT NULL AND user_session IS NOT NULL AND CAST(price AS VARCHAR) <> 'nan'),
b AS (
  SELECT name, chosen FROM (SELECT lower(trim(brand, ' ')) AS name, brand AS chosen, count(*) AS n FROM e GROUP BY brand)
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY n DESC, chosen) = 1
),
c AS (
  SELECT name, chosen FROM (SELECT lower(trim(category_code, ' ')) AS name, category_code AS chosen, count(*) AS n FROM e GROUP BY category_code)
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY n DESC, chosen) = 1
)
SELECT DISTINCT event_time, event_type, c.chosen AS category_code, b.chosen AS brand, price
FROM e JOIN b ON b.name = lower(trim(brand, ' ')) JOIN c ON c.name = lower(trim(category_code, ' '))
