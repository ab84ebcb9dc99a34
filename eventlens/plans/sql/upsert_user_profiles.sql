SELECT user_pseudo_id,
    min(event_timestamp) FILTER (is_session) AS first_session,
    max(event_timestamp) FILTER (is_session) AS last_session,
    count(*) FILTER (is_session) AS sessions, count(*) FILTER (is_order) AS orders,
    coalesce(sum(amount) FILTER (is_order), 0) AS revenue
FROM log
WHERE (is_session OR is_order) AND user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY ALL
