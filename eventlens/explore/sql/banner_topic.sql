SELECT content, count(*) AS events, topic FROM all_banner_clicks GROUP BY ALL
