WITH starts AS (
    SELECT user_pseudo_id, event_timestamp AS started, platform,
        list_filter(event_params, lambda p: p.key = 'entry')[1].value.string_value AS entry
    FROM log WHERE is_session
    QUALIFY row_number() OVER (PARTITION BY user_pseudo_id, started ORDER BY entry, platform) = 1
)
SELECT platform, entry, count(*) AS sessions, count(*) FILTER (carts > 0) AS carted,
    count(*) FILTER (orders > 0) AS ordered, sum(revenue) AS revenue,
    avg((orders > 0)::INTEGER) AS order_rate
FROM (${session_summaries}) JOIN starts USING (user_pseudo_id, started)
GROUP BY platform, entry
