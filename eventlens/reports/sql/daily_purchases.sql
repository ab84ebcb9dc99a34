SELECT date, orders, sessions, orders / sessions AS conversion_rate,
    coalesce(revenue, 0) / 1000000 AS revenue_millions
FROM (
    SELECT date, count(*) AS orders, sum(amount) AS revenue
    FROM log WHERE is_order AND in_window GROUP BY date
)
JOIN (SELECT date, count(*) AS sessions FROM log WHERE is_session GROUP BY date) USING (date)
