SELECT DISTINCT ON (user_pseudo_id) user_pseudo_id, event_timestamp, event_name, platform
FROM app_events WHERE user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL
ORDER BY event_timestamp, event_name NULLS LAST, platform NULLS LAST
