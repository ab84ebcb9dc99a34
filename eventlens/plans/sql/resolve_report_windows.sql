SELECT request_id,
    strftime(first_shard, '%Y%m%d') AS start_key, strftime(last_shard, '%Y%m%d') AS end_key,
    strftime(first_shard, '%Y/%m/%d') || '~' || strftime(last_shard, '%Y/%m/%d') AS period,
    count(DISTINCT shard_date) AS shards, count(shard_date) AS events,
    count(*) FILTER (event_name = 'session_start') AS sessions
FROM request_windows LEFT JOIN app_events ON shard_date BETWEEN first_shard AND last_shard
GROUP BY ALL
