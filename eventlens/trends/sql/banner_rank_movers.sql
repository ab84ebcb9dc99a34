WITH ranks AS (
    SELECT shard_week AS week_start, topic, store, count(*) AS clicks,
        row_number() OVER (PARTITION BY shard_week ORDER BY count(*) DESC, topic, store) AS rank
    FROM banner_clicks GROUP BY shard_week, topic, store
),
past AS (SELECT * REPLACE (week_start + 7 AS week_start) FROM ranks)
SELECT week_start, topic, store,
    coalesce(now.clicks, 0) AS clicks, coalesce(past.clicks, 0) AS previous_clicks,
    now.rank AS rank, past.rank AS previous_rank,
    CASE WHEN past.rank IS NULL OR past.rank > 30 THEN 'entered'
         WHEN now.rank IS NULL OR now.rank > 30 THEN 'left'
         WHEN now.rank < past.rank THEN 'up'
         WHEN now.rank > past.rank THEN 'down'
         ELSE 'same' END AS movement
FROM ranks AS now FULL JOIN past USING (week_start, topic, store)
WHERE (now.rank <= 30 OR past.rank <= 30)
    AND week_start IN (SELECT week_start FROM ranks INTERSECT SELECT week_start FROM past)
