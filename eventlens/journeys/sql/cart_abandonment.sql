WITH items AS (
    SELECT *, list_filter(event_params, lambda p: p.key = 'item_id')[1].value.int_value AS item_id
    FROM log WHERE user_pseudo_id IS NOT NULL AND date IS NOT NULL
),
carts AS (
    SELECT item_id, user_pseudo_id, NOT EXISTS (
        FROM items AS sale
        WHERE sale.is_order AND sale.item_id = cart.item_id
            AND sale.user_pseudo_id = cart.user_pseudo_id
            AND sale.event_timestamp >= cart.event_timestamp
    ) AS left_there
    FROM items AS cart WHERE event_name = 'add_to_cart' AND item_id IS NOT NULL
)
SELECT item_id, count(DISTINCT user_pseudo_id) AS cart_users,
    count(DISTINCT user_pseudo_id) FILTER (left_there) AS abandoning_users,
    abandoning_users / cart_users AS abandonment_rate
FROM carts GROUP BY item_id
