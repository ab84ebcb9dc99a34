SELECT category, platform, local_week AS week_start, count(*) AS clicks,
    count(DISTINCT user_pseudo_id) AS users
FROM home_clicks GROUP BY CUBE (category, platform, local_week) HAVING clicks > 0
