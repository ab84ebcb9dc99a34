SELECT date, coalesce(sum(amount), 0) AS revenue
FROM log WHERE is_order AND date IS NOT NULL GROUP BY date
