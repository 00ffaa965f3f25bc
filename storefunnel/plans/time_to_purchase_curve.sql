-- Share of users who purchase in a top-level category within so many days of their first view there.
-- DuckDB SQL over the store tables registered as views under their names.
WITH known AS (
    SELECT user_id, split_part(category_code, '.', 1) AS top_level_category, event_type, event_time
    FROM store_events WHERE category_code IS NOT NULL AND event_type IN ('view', 'purchase')
),
viewed AS (
    SELECT user_id, top_level_category, min(event_time) AS started FROM known WHERE event_type = 'view' GROUP BY ALL
),
cases AS (
    SELECT v.user_id, v.top_level_category, v.started, min(k.event_time) AS bought
    FROM viewed AS v LEFT JOIN known AS k
      ON k.user_id = v.user_id AND k.top_level_category = v.top_level_category AND k.event_type = 'purchase' AND k.event_time >= v.started
    GROUP BY ALL
),
lengths AS (
    SELECT top_level_category, bought,
           CAST(floor(epoch(coalesce(bought, (SELECT max(event_time) FROM store_events)) - started) / 86400) AS INTEGER) AS length
    FROM cases
),
days AS (
    SELECT top_level_category, CAST(unnest(range(max(length) + 1)) AS INTEGER) AS day FROM lengths GROUP BY top_level_category
),
counts AS (
    SELECT d.top_level_category, d.day, count(*) AS at_risk, count(*) FILTER (WHERE l.length = d.day AND l.bought IS NOT NULL) AS purchases
    FROM days AS d JOIN lengths AS l ON l.top_level_category = d.top_level_category AND l.length >= d.day
    GROUP BY ALL
)
SELECT top_level_category, day, at_risk, purchases,
       1 - product(1 - purchases / at_risk) OVER (PARTITION BY top_level_category ORDER BY day) AS bought_share
FROM counts
