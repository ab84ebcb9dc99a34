SELECT event_name,
    strftime(min(shard_date), '%Y/%m/%d') || '~' || strftime(max(shard_date), '%Y/%m/%d') AS period
FROM app_events GROUP BY event_name
