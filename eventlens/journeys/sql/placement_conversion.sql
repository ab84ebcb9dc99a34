WITH outcomes AS (
    SELECT category, platform, (
        SELECT list(event_name) FROM app_events AS later
        WHERE later.user_pseudo_id = click.user_pseudo_id
            AND later.event_name IN ('add_to_cart', 'ecommerce_purchase')
            AND later.event_timestamp - click.event_timestamp BETWEEN 0 AND 1800000000
    ) AS followed_by
    FROM home_clicks AS click WHERE user_pseudo_id IS NOT NULL
)
SELECT category, platform, count(*) AS clicks,
    count(*) FILTER (list_contains(followed_by, 'add_to_cart')) AS carted,
    count(*) FILTER (list_contains(followed_by, 'ecommerce_purchase')) AS ordered,
    ordered / clicks AS order_rate
FROM outcomes GROUP BY category, platform
