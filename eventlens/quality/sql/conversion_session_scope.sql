SELECT date, count(*) FILTER (is_order AND in_window) AS orders,
    count(*) FILTER (is_session AND in_window) AS sessions_bounded,
    count(*) FILTER (is_session) AS sessions_unbounded,
    orders / nullif(sessions_bounded, 0) AS rate_bounded,
    orders / nullif(sessions_unbounded, 0) AS rate_unbounded
FROM log WHERE date IS NOT NULL GROUP BY date HAVING orders > 0
