WITH e AS (
    SELECT DISTINCT event_time, event_type, category_code, brand, price
    FROM store_events
    WHERE event_time IS NOT NULL AND event_type IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL
        AND category_code IS NOT NULL AND brand IS NOT NULL AND price IS NOT NULL AND CAST(price AS VARCHAR) <> 'nan'
        AND user_id IS NOT NULL AND user_session IS NOT NULL
),
hours AS (
    SELECT unnest(generate_series(min(date_trunc('hour', event_time)), max(date_trunc('hour', event_time)), INTERVAL 1 HOUR)) AS event_hour
    FROM e
),
counts AS (
    SELECT
        event_hour,
        count(*) FILTER (event_type = 'view') AS views,
        count(*) FILTER (event_type = 'cart') AS carts,
        count(*) FILTER (event_type = 'purchase') AS purchases
    FROM hours LEFT JOIN e ON date_trunc('hour', event_time) = event_hour
    GROUP BY 1
),
measured AS (
    SELECT event_hour, 'views' AS measure, CAST(views AS DOUBLE) AS value FROM counts
    UNION ALL
    SELECT event_hour, 'cart_per_view', carts / nullif(views, 0) FROM counts
    UNION ALL
    SELECT event_hour, 'purchase_per_view', purchases / nullif(views, 0) FROM counts
),
usual AS (
    SELECT *, median(value) OVER (PARTITION BY measure, hour(event_hour)) AS usual_value FROM measured
),
spread AS (
    SELECT *, median(abs(value - usual_value)) OVER (PARTITION BY measure, hour(event_hour)) AS spread FROM usual
),
found AS (
    SELECT *, (value - usual_value) / nullif(1.4826 * spread, 0) AS deviation FROM spread
)
SELECT event_hour, measure, value, usual_value, deviation, coalesce(abs(deviation) > 4, false) AS unusual
FROM found
