SELECT date, count(*) FILTER (is_order) AS orders, count(*) FILTER (is_session) AS sessions,
    orders / sessions AS conversion_rate,
    coalesce(sum(amount) FILTER (is_order), 0) / 1000000 AS revenue_millions
FROM log WHERE date IS NOT NULL GROUP BY date HAVING orders > 0 AND sessions > 0
