WITH stored AS (
    SELECT *, 'final' AS status FROM app_events
    UNION ALL
    SELECT *, 'provisional' FROM intraday_events
    WHERE shard_date NOT IN (SELECT shard_date FROM app_events)
)
SELECT shard_date, status, count(*) AS events,
    count(*) FILTER (event_name = 'session_start') AS sessions,
    count(*) FILTER (event_name = 'ecommerce_purchase') AS orders,
    count(DISTINCT user_pseudo_id) AS users,
    (SELECT count(*) FROM intraday_events AS old
     WHERE old.shard_date = stored.shard_date AND status = 'final') AS replaced_rows
FROM stored GROUP BY shard_date, status
