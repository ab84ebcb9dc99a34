WITH weeks AS (
    SELECT local_week AS week_start, platform,
        count(*) FILTER (is_session) AS sessions, count(*) FILTER (is_order) AS orders,
        coalesce(sum(amount) FILTER (is_order), 0) AS revenue
    FROM log WHERE (is_session OR is_order) AND date IS NOT NULL AND platform IS NOT NULL
    GROUP BY ALL
)
SELECT now.*, now.orders / nullif(now.sessions, 0) AS conversion_rate,
    past.orders AS previous_orders, past.revenue AS previous_revenue,
    (now.orders - past.orders) / nullif(past.orders, 0) AS orders_growth
FROM weeks AS now
LEFT JOIN weeks AS past ON past.platform = now.platform AND past.week_start = now.week_start - 7
