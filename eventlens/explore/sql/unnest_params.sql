SELECT shard_date, event_timestamp, event_name, user_pseudo_id, (place - 1)::INTEGER AS position,
    entry.key AS param_key, entry.value.string_value, entry.value.int_value, entry.value.double_value
FROM (
    SELECT *, unnest(event_params) AS entry, generate_subscripts(event_params, 1) AS place
    FROM app_events
)
