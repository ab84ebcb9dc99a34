SELECT store, count(*) AS clicks, colour
FROM all_banner_clicks LEFT JOIN store_styles USING (store) GROUP BY ALL
