WITH items AS (
    SELECT list_filter(event_params, lambda p: p.key = 'item_id')[1].value.int_value AS item_id,
        count(*) FILTER (event_name = 'mt_home_product_click') AS home_clicks,
        count(*) FILTER (event_name = 'view_item') AS views,
        count(*) FILTER (event_name = 'add_to_cart') AS carts,
        count(*) FILTER (is_order) AS orders,
        count(DISTINCT user_pseudo_id) FILTER (is_order) AS buyers,
        coalesce(sum(amount) FILTER (is_order), 0) AS revenue
    FROM log
    WHERE event_name IN ('mt_home_product_click', 'view_item', 'add_to_cart', 'ecommerce_purchase')
    GROUP BY ALL
)
SELECT *, row_number() OVER by_revenue AS rank,
    sum(revenue) OVER by_revenue / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM items WHERE item_id IS NOT NULL
WINDOW by_revenue AS (ORDER BY round(revenue, 2) DESC, item_id)
UNION ALL BY NAME
FROM items WHERE item_id IS NULL
