FROM (${daily_counts}) ORDER BY date OFFSET 2
