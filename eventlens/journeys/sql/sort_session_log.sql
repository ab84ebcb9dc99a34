SELECT row_number() OVER (
        ORDER BY event_timestamp NULLS LAST, user_pseudo_id NULLS LAST, platform NULLS LAST,
            shard_date
    ) AS position,
    event_timestamp, user_pseudo_id, platform, shard_date
FROM app_events WHERE event_name = 'session_start'
