SELECT strftime(shard_date, '%Y%m%d') AS shard_key, event_date, count(*) AS events
FROM app_events GROUP BY ALL
