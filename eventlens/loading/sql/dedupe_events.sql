SELECT shard_date, event_name, count(*) AS rows_in,
    count(*) FILTER (copy = 1) AS rows_kept, count(*) FILTER (copy > 1) AS rows_removed
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY event_timestamp, event_name, user_pseudo_id, platform, event_params
        ORDER BY loaded_at, shard_date
    ) AS copy
    FROM app_events
)
GROUP BY ALL
