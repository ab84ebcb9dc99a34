SELECT shard_date, date, count(*) AS events FROM log GROUP BY ALL
