WITH earlier AS (
    SELECT date,
        count(*) FILTER (is_order AND in_window) AS orders,
        count(*) FILTER (is_session) AS sessions,
        coalesce(sum(amount) FILTER (is_order AND in_window), 0) / 1000000 AS revenue_millions
    FROM log WHERE loaded_at < TIMESTAMP '2024-03-25'
    GROUP BY date HAVING orders > 0 AND sessions > 0
)
SELECT date, if(earlier.orders IS NULL, 'new', 'restated') AS change,
    earlier.orders AS orders_before, later.orders AS orders_after,
    earlier.sessions AS sessions_before, later.sessions AS sessions_after,
    earlier.revenue_millions AS revenue_before, later.revenue_millions AS revenue_after
FROM (${daily_purchases}) AS later LEFT JOIN earlier USING (date)
WHERE earlier.orders IS DISTINCT FROM later.orders OR earlier.sessions <> later.sessions
