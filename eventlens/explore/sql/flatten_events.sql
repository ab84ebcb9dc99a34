SELECT strftime(shard_date, '%Y%m%d') AS shard_key, event_timestamp, date,
    month(date) || '/' || day(date) AS day_label,
    event_name, user_pseudo_id, platform, content, amount
FROM log
