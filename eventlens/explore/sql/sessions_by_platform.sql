SELECT platform, count(*) AS sessions FROM log WHERE is_session GROUP BY ALL
