WITH audiences AS (
    SELECT store, list(DISTINCT user_pseudo_id) AS members
    FROM all_banner_clicks WHERE user_pseudo_id IS NOT NULL GROUP BY store
)
SELECT a.store AS store_a, b.store AS store_b,
    len(a.members) AS users_a, len(b.members) AS users_b,
    len(list_intersect(a.members, b.members)) AS shared_users,
    shared_users / list_unique(a.members || b.members) AS jaccard
FROM audiences AS a JOIN audiences AS b ON a.store < b.store
