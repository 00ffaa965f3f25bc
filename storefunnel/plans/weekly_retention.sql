-- New users of each week who are active, and who purchase, in each later week.
-- DuckDB SQL over the store tables registered as views under their names.
WITH weeks AS (
    SELECT user_id, CAST(date_trunc('week', timezone('UTC', event_time)) AS DATE) AS week, coalesce(bool_or(event_type = 'purchase'), false) AS bought
    FROM store_events GROUP BY ALL
),
users AS (SELECT user_id, min(week) AS first_week FROM weeks GROUP BY user_id),
sizes AS (SELECT first_week, count(*) AS new_users FROM users GROUP BY first_week),
grid AS (
    SELECT first_week, new_users, CAST(unnest(range(0, (SELECT max(week) FROM weeks) - first_week + 1, 7)) / 7 AS INTEGER) AS weeks_later FROM sizes
)
SELECT g.first_week, g.weeks_later, g.new_users, count(w.user_id) AS active_users, count(*) FILTER (WHERE w.bought) AS buying_users,
       count(w.user_id) / g.new_users AS retention_rate
FROM grid AS g
JOIN users AS u ON u.first_week = g.first_week
LEFT JOIN weeks AS w ON w.user_id = u.user_id AND w.week = g.first_week + 7 * g.weeks_later
GROUP BY g.first_week, g.weeks_later, g.new_users
