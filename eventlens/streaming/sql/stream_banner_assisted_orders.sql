SELECT user_pseudo_id, ordered_at, count(clicked_at) AS assists, max(clicked_at) AS last_click
FROM (
    SELECT DISTINCT user_pseudo_id, event_timestamp AS ordered_at
    FROM log WHERE is_order AND user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL
)
LEFT JOIN (
    SELECT DISTINCT user_pseudo_id AS clicker, event_timestamp AS clicked_at
    FROM app_events WHERE event_name = 'mt_home_banner_click'
) ON clicker = user_pseudo_id AND ordered_at - clicked_at BETWEEN 0 AND 1800000000
GROUP BY ALL
