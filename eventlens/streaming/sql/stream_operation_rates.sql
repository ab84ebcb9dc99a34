SELECT shard_date, platform, event_name, events, sessions,
    events / nullif(sessions, 0) AS per_session
FROM (SELECT shard_date, platform, event_name, count(*) AS events FROM reported_actions GROUP BY ALL)
JOIN (
    SELECT shard_date, platform, count(*) FILTER (is_session) AS sessions
    FROM counted_actions GROUP BY ALL
) USING (shard_date, platform)
