-- Category conversion of this cleaning beside that of another engine.
-- DuckDB SQL over the store tables registered as views under their names.
-- NaN is found on the text form: DuckDB folds isnan() on a Parquet column away using column statistics.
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
),
cloud AS (
    SELECT category_code, CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases, CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS views
    FROM foreign_clean_events GROUP BY category_code
)
SELECT coalesce(l.category_code, r.category_code) AS category_code,
       l.views AS local_views, l.purchases AS local_purchases,
       CAST(l.purchases AS DOUBLE) / NULLIF(CAST(l.views AS DOUBLE), 0) AS local_rate,
       r.views AS cloud_views, r.purchases AS cloud_purchases,
       CAST(r.purchases AS DOUBLE) / NULLIF(CAST(r.views AS DOUBLE), 0) AS cloud_rate,
       CAST(l.purchases AS DOUBLE) / NULLIF(CAST(l.views AS DOUBLE), 0)
           - CAST(r.purchases AS DOUBLE) / NULLIF(CAST(r.views AS DOUBLE), 0) AS rate_difference
FROM category_conversion l FULL OUTER JOIN cloud r ON l.category_code IS NOT DISTINCT FROM r.category_code
