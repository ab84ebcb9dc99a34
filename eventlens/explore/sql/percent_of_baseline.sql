SELECT *, clicks / nullif(sessions, 0) * 100 AS pct_of_sessions
FROM (
    SELECT category, count(*) AS clicks, (SELECT count(*) FROM log WHERE is_session) AS sessions
    FROM home_clicks GROUP BY category
)
