SELECT user_pseudo_id AS id, event_name AS event, platform, event_timestamp AS time FROM app_events
