-- A local day ends at 16:00 UTC, so its figures close 40 hours after that date's UTC midnight.
SELECT date,
    count(*) FILTER (is_session AND NOT late) AS sessions,
    count(*) FILTER (is_order AND NOT late) AS orders,
    coalesce(sum(amount) FILTER (is_order AND NOT late), 0) AS revenue,
    count(*) FILTER (is_session AND late) AS late_sessions,
    count(*) FILTER (is_order AND late) AS late_orders
FROM (SELECT *, loaded_at >= date + INTERVAL 40 HOUR AS late FROM log)
WHERE (is_session OR is_order) AND date IS NOT NULL GROUP BY date
