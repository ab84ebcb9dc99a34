SELECT shard_date, event_timestamp, event_name, user_pseudo_id, platform, list_filter(
    event_params,
    lambda p: p.key = 'content' AND regexp_matches(p.value.string_value, '(?s)search.use')
)[1].value.string_value AS text
FROM app_events WHERE text IS NOT NULL
