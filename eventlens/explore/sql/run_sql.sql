SELECT platform, count(*) AS sessions FROM log WHERE is_session AND in_window GROUP BY ALL
