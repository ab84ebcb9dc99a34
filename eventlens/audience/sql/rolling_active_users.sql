SELECT shard_date,
    count(DISTINCT id) FILTER (active = shard_date) AS users_1d,
    count(DISTINCT id) FILTER (active > shard_date - 7) AS users_7d,
    count(DISTINCT id) AS users_31d,
    users_1d / nullif(users_31d, 0) AS stickiness
FROM (SELECT DISTINCT shard_date FROM app_events)
LEFT JOIN (SELECT DISTINCT shard_date AS active, user_pseudo_id AS id FROM log WHERE is_session)
    ON active BETWEEN shard_date - 30 AND shard_date
GROUP BY shard_date
