SELECT category,
    count(*) FILTER (platform = 'ANDROID') AS android, count(*) FILTER (platform = 'IOS') AS ios,
    count(*) FILTER (platform NOT IN ('ANDROID', 'IOS')) AS other
FROM home_clicks GROUP BY category
