WITH e AS (SELECT DISTINCT * FROM store_events WHERE event_time IS NOT NULL AND event_type IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND category_code IS NOT NULL AND brand IS NOT NULL AND price IS NOT NULL AND user_id IS NOT NULL AND user_session IS NOT NULL AND CAST(price AS VARCHAR) <> 'nan'),
n AS (SELECT product_id, price, count(*) AS n FROM e GROUP BY ALL),
u AS (SELECT product_id, price AS usual FROM n QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY n DESC, price) = 1),
x AS (
  SELECT split_part(category_code, '.', 1) AS top_level_category, event_type AS k,
    CASE WHEN price < usual THEN 'below' WHEN price > usual THEN 'above' ELSE 'usual' END AS price_position
  FROM e JOIN u USING (product_id)
), c AS (
  SELECT top_level_category, price_position, count(*) FILTER (k = 'view') AS views, count(*) FILTER (k = 'cart') AS carts,
    count(*) FILTER (k = 'purchase') AS purchases FROM x GROUP BY ALL
)
SELECT *, carts / nullif(views, 0) AS cart_per_view, purchases / nullif(views, 0) AS purchase_per_view FROM c
