SELECT coalesce(name, 'all') AS event_name, name IS NULL AS is_total,
    count(*) FILTER (platform = 'ANDROID') AS android, count(*) FILTER (platform = 'IOS') AS ios,
    count(*) FILTER (platform NOT IN ('ANDROID', 'IOS')) AS other, count(*) AS total
FROM (SELECT event_name AS name, platform FROM counted_actions WHERE event_name IS NOT NULL)
GROUP BY ROLLUP (name)
