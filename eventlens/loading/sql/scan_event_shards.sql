SELECT suffix, shard_date, suffix BETWEEN '20240301' AND '20240331' AS in_window,
    count(*) AS events, count(*) FILTER (event_name = 'session_start') AS sessions,
    coalesce(sum(len(event_params)), 0)::BIGINT AS params
FROM (
    SELECT strftime(shard_date, '%Y%m%d') AS suffix, shard_date, event_name, event_params
    FROM app_events
    UNION ALL
    SELECT strftime(shard_date, 'intraday_%Y%m%d'), NULL, event_name, event_params
    FROM intraday_events
)
GROUP BY ALL
