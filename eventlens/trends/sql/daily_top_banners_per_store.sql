SELECT date, store,
    row_number() OVER (PARTITION BY date, store ORDER BY count(*) DESC, topic) AS rank,
    topic, count(*) AS clicks, count(*) / sum(count(*)) OVER (PARTITION BY date, store) AS share
FROM banner_clicks WHERE date IS NOT NULL GROUP BY date, store, topic QUALIFY rank <= 3
