SELECT event_name,
    CASE event_name
        WHEN 'add_to_cart' THEN '加入購物車'
        WHEN 'ecommerce_purchase' THEN '完成結帳'
        WHEN 'search' THEN '搜尋功能'
    END AS label,
    platform, events, coalesce(starts, 0) AS sessions,
    round_even(events / starts * 100, 0) / 100 AS per_session
FROM (
    SELECT event_name, platform, count(*) AS events
    FROM reported_actions WHERE in_window GROUP BY ALL
)
LEFT JOIN (
    SELECT platform, count(*) AS starts
    FROM counted_actions WHERE in_window AND is_session GROUP BY ALL
) USING (platform)
