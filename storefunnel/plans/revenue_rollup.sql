WITH sold AS (
    SELECT DISTINCT * FROM store_events
    WHERE event_type = 'purchase' AND CAST(price AS VARCHAR) <> 'nan'
),
named AS (SELECT *, split_part(category_code, '.', 1) AS top FROM sold),
groups AS (
    SELECT 0 AS level, NULL AS top_level_category, NULL AS category_code, NULL AS brand, count(*) AS purchases, fsum(price) AS revenue FROM named
    UNION ALL
    SELECT 1, top, NULL, NULL, count(*), fsum(price) FROM named GROUP BY top
    UNION ALL
    SELECT 2, top, category_code, NULL, count(*), fsum(price) FROM named GROUP BY top, category_code
    UNION ALL
    SELECT 3, top, category_code, brand, count(*), fsum(price) FROM named GROUP BY top, category_code, brand
)
SELECT *, 100 * revenue / nullif((SELECT revenue FROM groups WHERE level = 0), 0) AS revenue_share_pct
FROM groups
