SELECT platform, event_name, count(*) AS events, sessions,
    count(*) / nullif(sessions, 0) AS per_session
FROM counted_actions
JOIN (SELECT platform, count(*) FILTER (is_session) AS sessions FROM counted_actions GROUP BY ALL)
    USING (platform)
WHERE event_name IN ('search', 'view_item', 'add_to_cart', 'begin_check', 'checkout_progress',
                     'ecommerce_purchase')
GROUP BY platform, event_name, sessions
