-- Rows of each published funnel report.
-- DuckDB SQL over the store tables registered as views under their names.
-- NaN is found on the text form: DuckDB folds isnan() on a Parquet column away using column statistics.
SELECT 'category_conversion' AS report_name, CAST(count(*) AS BIGINT) AS rows_written FROM (
WITH cleaned AS (
    SELECT DISTINCT event_time, event_type, category_code, brand, price
    FROM store_events
    WHERE event_time IS NOT NULL AND event_type IS NOT NULL AND product_id IS NOT NULL
      AND category_id IS NOT NULL AND category_code IS NOT NULL AND brand IS NOT NULL
      AND price IS NOT NULL AND NOT lower(CAST(price AS VARCHAR)) IN ('nan', '-nan') AND user_id IS NOT NULL AND user_session IS NOT NULL
),
category_conversion AS (
    SELECT category_code, CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases, CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS views
    FROM cleaned GROUP BY category_code
)
SELECT category_code, purchases, views,
       CAST(purchases AS DOUBLE) / NULLIF(CAST(views AS DOUBLE), 0) AS conversion_rate
FROM category_conversion
ORDER BY conversion_rate DESC NULLS LAST, category_code ASC
)
UNION ALL
SELECT 'category_purchase_share' AS report_name, CAST(count(*) AS BIGINT) AS rows_written FROM (
WITH cleaned AS (
    SELECT DISTINCT event_time, event_type, category_code, brand, price
    FROM store_events
    WHERE event_time IS NOT NULL AND event_type IS NOT NULL AND product_id IS NOT NULL
      AND category_id IS NOT NULL AND category_code IS NOT NULL AND brand IS NOT NULL
      AND price IS NOT NULL AND NOT lower(CAST(price AS VARCHAR)) IN ('nan', '-nan') AND user_id IS NOT NULL AND user_session IS NOT NULL
)
SELECT category_code,
       100.0::DOUBLE * CAST(CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS purchase_share_pct
FROM cleaned WHERE category_code IS NOT NULL GROUP BY category_code
ORDER BY purchase_share_pct DESC, category_code ASC
)
UNION ALL
SELECT 'price_conversion' AS report_name, CAST(count(*) AS BIGINT) AS rows_written FROM (
WITH cleaned AS (
    SELECT DISTINCT event_time, event_type, category_code, brand, price
    FROM store_events
    WHERE event_time IS NOT NULL AND event_type IS NOT NULL AND product_id IS NOT NULL
      AND category_id IS NOT NULL AND category_code IS NOT NULL AND brand IS NOT NULL
      AND price IS NOT NULL AND NOT lower(CAST(price AS VARCHAR)) IN ('nan', '-nan') AND user_id IS NOT NULL AND user_session IS NOT NULL
),
banded AS (
    SELECT CASE WHEN price IS NULL OR lower(CAST(price AS VARCHAR)) IN ('nan', '-nan') THEN NULL
         WHEN price <= 20 THEN '0-20' WHEN price <= 50 THEN '21-50' WHEN price <= 100 THEN '51-100'
         WHEN price <= 200 THEN '101-200' WHEN price <= 500 THEN '201-500' ELSE '500+' END AS price_range,
           split_part(category_code, '.', 1) AS top_level_category, event_type
    FROM cleaned WHERE event_type IN ('view', 'cart')
),
counts AS (
    SELECT price_range, top_level_category, CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS views, CAST(count(*) FILTER (WHERE event_type = 'cart') AS BIGINT) AS carts
    FROM banded GROUP BY price_range, top_level_category
),
price_conversion AS (
    SELECT price_range, top_level_category, views, carts,
           CASE WHEN views > 0 THEN CAST(carts AS DOUBLE) / CAST(views AS DOUBLE) ELSE 0.0 END AS conversion_rate
    FROM counts
),
with_error AS (
    SELECT *, CASE WHEN views = 0 THEN 0.0 WHEN conversion_rate > 1 THEN NULL
                   ELSE sqrt(conversion_rate * (1.0 - conversion_rate) / CAST(views AS DOUBLE)) END AS margin_of_error
    FROM price_conversion
)
SELECT price_range, top_level_category, views, carts, conversion_rate, margin_of_error FROM with_error
)
UNION ALL
SELECT 'price_conversion_viewed' AS report_name, CAST(count(*) AS BIGINT) AS rows_written FROM (
WITH cleaned AS (
    SELECT DISTINCT event_time, event_type, category_code, brand, price
    FROM store_events
    WHERE event_time IS NOT NULL AND event_type IS NOT NULL AND product_id IS NOT NULL
      AND category_id IS NOT NULL AND category_code IS NOT NULL AND brand IS NOT NULL
      AND price IS NOT NULL AND NOT lower(CAST(price AS VARCHAR)) IN ('nan', '-nan') AND user_id IS NOT NULL AND user_session IS NOT NULL
),
banded AS (
    SELECT CASE WHEN price IS NULL OR lower(CAST(price AS VARCHAR)) IN ('nan', '-nan') THEN NULL
         WHEN price <= 20 THEN '0-20' WHEN price <= 50 THEN '21-50' WHEN price <= 100 THEN '51-100'
         WHEN price <= 200 THEN '101-200' WHEN price <= 500 THEN '201-500' ELSE '500+' END AS price_range,
           split_part(category_code, '.', 1) AS top_level_category, event_type
    FROM cleaned WHERE category_code IS NOT NULL AND event_type IN ('view', 'cart')
),
counts AS (
    SELECT price_range, top_level_category, CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS views, CAST(count(*) FILTER (WHERE event_type = 'cart') AS BIGINT) AS carts
    FROM banded GROUP BY price_range, top_level_category
),
viewed AS (
    SELECT price_range, top_level_category, views, carts,
           CAST(carts AS DOUBLE) / CAST(views AS DOUBLE) AS conversion_rate
    FROM counts WHERE views > 0
)
SELECT * FROM viewed ORDER BY CAST(list_position(['0-20', '21-50', '51-100', '101-200', '201-500', '500+'], price_range) AS BIGINT), top_level_category
)
UNION ALL
SELECT 'category_event_grid' AS report_name, CAST(count(*) AS BIGINT) AS rows_written FROM (
WITH cleaned AS (
    SELECT DISTINCT event_time, event_type, category_code, brand, price
    FROM store_events
    WHERE event_time IS NOT NULL AND event_type IS NOT NULL AND product_id IS NOT NULL
      AND category_id IS NOT NULL AND category_code IS NOT NULL AND brand IS NOT NULL
      AND price IS NOT NULL AND NOT lower(CAST(price AS VARCHAR)) IN ('nan', '-nan') AND user_id IS NOT NULL AND user_session IS NOT NULL
),
categories AS (
    SELECT split_part(category_code, '.', 1) AS top_level_category,
           CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS v, CAST(count(*) FILTER (WHERE event_type = 'cart') AS BIGINT) AS c, CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS p
    FROM cleaned WHERE category_code IS NOT NULL GROUP BY 1
)
SELECT top_level_category, 'view' AS event_type, v AS event_count FROM categories
UNION ALL SELECT top_level_category, 'cart', c FROM categories
UNION ALL SELECT top_level_category, 'purchase', p FROM categories
)
UNION ALL
SELECT 'top_abandoned_categories' AS report_name, CAST(count(*) AS BIGINT) AS rows_written FROM (
WITH cleaned AS (
    SELECT DISTINCT event_time, event_type, category_code, brand, price
    FROM store_events
    WHERE event_time IS NOT NULL AND event_type IS NOT NULL AND product_id IS NOT NULL
      AND category_id IS NOT NULL AND category_code IS NOT NULL AND brand IS NOT NULL
      AND price IS NOT NULL AND NOT lower(CAST(price AS VARCHAR)) IN ('nan', '-nan') AND user_id IS NOT NULL AND user_session IS NOT NULL
),
counts AS (
    SELECT category_code, CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS views, CAST(count(*) FILTER (WHERE event_type = 'cart') AS BIGINT) AS carts, CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases
    FROM cleaned WHERE category_code IS NOT NULL AND event_type IS NOT NULL GROUP BY category_code
)
SELECT category_code, views, carts, purchases,
       100.0::DOUBLE * CAST(carts - purchases AS DOUBLE) / NULLIF(CAST(carts AS DOUBLE), 0) AS cart_abandonment_pct
FROM counts
ORDER BY cart_abandonment_pct DESC NULLS LAST, category_code ASC
LIMIT 20
)
UNION ALL
SELECT 'cart_abandonment' AS report_name, CAST(count(*) AS BIGINT) AS rows_written FROM (
WITH cleaned AS (
    SELECT DISTINCT event_time, event_type, category_code, brand, price
    FROM store_events
    WHERE event_time IS NOT NULL AND event_type IS NOT NULL AND product_id IS NOT NULL
      AND category_id IS NOT NULL AND category_code IS NOT NULL AND brand IS NOT NULL
      AND price IS NOT NULL AND NOT lower(CAST(price AS VARCHAR)) IN ('nan', '-nan') AND user_id IS NOT NULL AND user_session IS NOT NULL
),
counts AS (
    SELECT split_part(category_code, '.', 1) AS top_level_category,
           CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS views, CAST(count(*) FILTER (WHERE event_type = 'cart') AS BIGINT) AS carts, CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases
    FROM cleaned WHERE category_code IS NOT NULL AND event_type IN ('view', 'cart', 'purchase')
    GROUP BY 1
),
cart_abandonment AS (
    SELECT top_level_category, views, carts, purchases,
           CASE WHEN carts > 0 THEN CAST(carts - purchases AS DOUBLE) / CAST(carts AS DOUBLE) ELSE 0.0 END
               AS cart_abandonment_rate
    FROM counts
)
SELECT * FROM cart_abandonment
)
UNION ALL
SELECT 'top_brands' AS report_name, CAST(count(*) AS BIGINT) AS rows_written FROM (
WITH cleaned AS (
    SELECT DISTINCT event_time, event_type, category_code, brand, price
    FROM store_events
    WHERE event_time IS NOT NULL AND event_type IS NOT NULL AND product_id IS NOT NULL
      AND category_id IS NOT NULL AND category_code IS NOT NULL AND brand IS NOT NULL
      AND price IS NOT NULL AND NOT lower(CAST(price AS VARCHAR)) IN ('nan', '-nan') AND user_id IS NOT NULL AND user_session IS NOT NULL
),
brands AS (
    SELECT brand, CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS views, CAST(count(*) FILTER (WHERE event_type = 'cart') AS BIGINT) AS carts, CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases,
           CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) + CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS total_engagement
    FROM cleaned WHERE brand IS NOT NULL GROUP BY brand
)
SELECT * FROM brands ORDER BY total_engagement DESC, brand ASC LIMIT 20
)
UNION ALL
SELECT 'brand_category_engagement' AS report_name, CAST(count(*) AS BIGINT) AS rows_written FROM (
WITH cleaned AS (
    SELECT DISTINCT event_time, event_type, category_code, brand, price
    FROM store_events
    WHERE event_time IS NOT NULL AND event_type IS NOT NULL AND product_id IS NOT NULL
      AND category_id IS NOT NULL AND category_code IS NOT NULL AND brand IS NOT NULL
      AND price IS NOT NULL AND NOT lower(CAST(price AS VARCHAR)) IN ('nan', '-nan') AND user_id IS NOT NULL AND user_session IS NOT NULL
),
engagement AS (
    SELECT brand, split_part(category_code, '.', 1) AS top_level_category,
           CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS views, CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases,
           CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) + CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS total_engagement
    FROM cleaned WHERE event_type IN ('view', 'purchase') GROUP BY 1, 2
)
SELECT * FROM engagement
)
