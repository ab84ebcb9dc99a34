SELECT shard_date, category, clicks, sessions,
    clicks / nullif(sessions, 0) * 100 AS pct_of_sessions
FROM (SELECT shard_date, category, count(*) AS clicks FROM home_clicks GROUP BY ALL)
JOIN (SELECT shard_date, count(*) FILTER (is_session) AS sessions FROM log GROUP BY ALL)
    USING (shard_date)
