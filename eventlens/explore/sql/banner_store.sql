SELECT content, count(*) AS events, store FROM all_banner_clicks GROUP BY ALL
