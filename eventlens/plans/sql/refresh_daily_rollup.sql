SELECT shard_date, date, platform, event_name, count(*) AS events,
    coalesce(sum(amount) FILTER (is_order), 0) AS revenue
FROM log GROUP BY ALL
