SELECT event_name, content, category, count(*) AS events,
    CASE category
        WHEN 'coin_claim' THEN '領取F幣'
        WHEN 'coupon_claim' THEN '領取折價券'
        WHEN 'lifestyle_click' THEN '生活提案點擊'
        WHEN 'ad_banner_click' THEN '廣告橫幅點擊'
        WHEN 'tag_click' THEN '標籤點擊' || chr(10) || '(個人/關企)'
        WHEN 'deal' THEN '好康/大好康'
        WHEN 'product_click' THEN '商品點擊' || chr(10) || '(個人興趣/關企推薦)'
    END AS label
FROM home_clicks GROUP BY event_name, content, category
