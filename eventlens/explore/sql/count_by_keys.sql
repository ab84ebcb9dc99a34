SELECT topic, store, count(*) AS clicks FROM banner_clicks GROUP BY ALL
