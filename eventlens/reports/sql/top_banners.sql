SELECT row_number() OVER (ORDER BY clicks DESC, topic, store) AS rank, topic, store, clicks, colour
FROM (SELECT topic, store, count(*) AS clicks FROM banner_clicks WHERE in_window GROUP BY ALL)
LEFT JOIN store_styles USING (store)
QUALIFY rank <= 30
