SELECT date, orders, sessions
FROM (SELECT date, count(*) AS orders FROM log WHERE is_order GROUP BY date)
JOIN (SELECT date, count(*) AS sessions FROM log WHERE is_session GROUP BY date) USING (date)
