SELECT category, count(*) AS total FROM home_clicks GROUP BY category
