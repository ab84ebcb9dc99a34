SELECT date, platform, count(DISTINCT user_pseudo_id) AS users,
    count(DISTINCT user_pseudo_id) FILTER (is_order) AS buyers,
    count(*) FILTER (is_session) AS sessions,
    count(*) FILTER (event_name = 'search') AS searches,
    count(*) FILTER (event_name = 'add_to_cart') AS carts,
    count(*) FILTER (is_order) AS orders,
    coalesce(sum(amount) FILTER (is_order), 0) AS revenue,
    orders / nullif(sessions, 0) AS conversion_rate,
    avg(amount) FILTER (is_order) AS average_order
FROM log WHERE date IS NOT NULL GROUP BY date, platform
