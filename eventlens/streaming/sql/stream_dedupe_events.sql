SELECT event_timestamp, event_name, user_pseudo_id, platform,
    len(event_params)::INTEGER AS param_count
FROM app_events GROUP BY event_timestamp, event_name, user_pseudo_id, platform, event_params
