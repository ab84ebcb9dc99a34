SELECT user_pseudo_id, event_timestamp, date, shard_date, platform,
    count(*) OVER (PARTITION BY user_pseudo_id) AS sessions
FROM log WHERE is_session AND user_pseudo_id IS NOT NULL AND date IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_pseudo_id ORDER BY event_timestamp, shard_date, loaded_at, platform NULLS LAST
)
