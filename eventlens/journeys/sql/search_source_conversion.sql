WITH matched AS (
    SELECT platform,
        coalesce((
            SELECT first(source ORDER BY tag.event_timestamp DESC, source) FROM search_tags AS tag
            WHERE tag.user_pseudo_id = s.user_pseudo_id AND tag.platform = s.platform
                AND s.event_timestamp - tag.event_timestamp BETWEEN 0 AND 60000000
        ), 'keyboard') AS source,
        EXISTS (
            FROM app_events AS cart
            WHERE cart.event_name = 'add_to_cart'
                AND cart.user_pseudo_id = s.user_pseudo_id AND cart.platform = s.platform
                AND cart.event_timestamp - s.event_timestamp BETWEEN 0 AND 600000000
        ) AS led_to_cart
    FROM app_events AS s
    WHERE event_name = 'search'
        AND user_pseudo_id IS NOT NULL AND platform IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT platform, source, count(*) AS searches, count(*) FILTER (led_to_cart) AS carted,
    carted / searches AS cart_rate
FROM matched GROUP BY platform, source
