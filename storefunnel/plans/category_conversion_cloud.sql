-- Category conversion over another engine's cleaned events as stored.
-- DuckDB SQL over the store tables registered as views under their names.
WITH cloud AS (
    SELECT category_code, CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases, CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS views
    FROM foreign_clean_events GROUP BY category_code
)
SELECT category_code, purchases, views, CAST(purchases AS DOUBLE) / NULLIF(CAST(views AS DOUBLE), 0) AS conversion_rate
FROM cloud
ORDER BY conversion_rate DESC NULLS LAST, category_code ASC
