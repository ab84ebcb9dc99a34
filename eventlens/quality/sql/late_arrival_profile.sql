SELECT date, count(*) AS events,
    count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay >= 0 AND whole_hours = 0) AS within_hour,
    count(*) FILTER (whole_hours BETWEEN 1 AND 23) AS within_day,
    count(*) FILTER (whole_hours BETWEEN 24 AND 71) AS within_three_days,
    count(*) FILTER (whole_hours >= 72) AS later,
    max(delay) AS max_delay, count(DISTINCT shard_date) AS shards,
    count(*) FILTER (loaded_at < date + INTERVAL 16 HOUR) / count(*) AS complete_at_midnight
FROM (
    SELECT *, epoch_us(loaded_at) - event_timestamp AS delay, delay // 3600000000 AS whole_hours
    FROM log WHERE date IS NOT NULL
)
GROUP BY date
