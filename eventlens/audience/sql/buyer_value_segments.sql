SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM (
    SELECT user_pseudo_id, max(event_timestamp) AS last_order, count(*) AS orders,
        coalesce(sum(floor(amount)), 0) AS spend
    FROM log WHERE is_order AND user_pseudo_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL
)
