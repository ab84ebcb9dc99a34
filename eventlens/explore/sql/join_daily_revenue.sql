SELECT date, orders, sessions, coalesce(revenue, 0) AS revenue
FROM (
    SELECT date, count(*) FILTER (is_order) AS orders, count(*) FILTER (is_session) AS sessions
    FROM log WHERE (is_session OR is_order) AND date IS NOT NULL GROUP BY date
)
LEFT JOIN (${daily_revenue}) USING (date)
