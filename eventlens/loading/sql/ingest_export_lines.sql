SELECT line_id, shard_date, event_date, event_timestamp, event_name, user_pseudo_id, platform,
    len(event_params)::INTEGER AS param_count,
    list_filter(event_params, lambda p: p.key = 'content')[1].value.string_value AS content
FROM delivered_events
