SELECT platform, count(*) FILTER (is_session) AS sessions, count(*) FILTER (is_order) AS orders,
    orders / nullif(sessions, 0) AS conversion_rate
FROM log WHERE is_session OR is_order GROUP BY platform
