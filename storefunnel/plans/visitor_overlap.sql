WITH e AS (
    SELECT DISTINCT user_id, event_type, split_part(category_code, '.', 1) AS category
    FROM store_events
    WHERE category_code IS NOT NULL AND event_type IN ('view', 'purchase')
),
v AS (SELECT user_id, category FROM e WHERE event_type = 'view'),
b AS (SELECT user_id, category FROM e WHERE event_type = 'purchase'),
visitors AS (SELECT category, count(*) AS n FROM v GROUP BY 1),
buyers AS (SELECT category, count(*) AS n FROM b GROUP BY 1)
SELECT
    v.category AS visited_category,
    b.category AS bought_category,
    any_value(visitors.n) AS visitors,
    any_value(buyers.n) AS buyers,
    count(*) AS visitors_who_bought,
    count(*) / any_value(visitors.n) AS overlap_rate
FROM v
JOIN b USING (user_id)
JOIN visitors ON visitors.category = v.category
JOIN buyers ON buyers.category = b.category
GROUP BY 1, 2
