SELECT date, count(*) AS events, month(date) || '/' || day(date) AS label FROM log GROUP BY date
