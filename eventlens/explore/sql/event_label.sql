SELECT event_name, count(*) AS events,
    CASE WHEN contains(event_name, 'add_to_cart') THEN '加入購物車'
         WHEN contains(event_name, 'checkout_progress') THEN '購物車Step2'
         WHEN contains(event_name, 'ecommerce_purchase') THEN '完成結帳'
         WHEN contains(event_name, 'search') THEN '搜尋功能'
         WHEN contains(event_name, 'view_item') THEN '檢視商品' END AS label
FROM app_events GROUP BY event_name
