SELECT shard_date, count(*) AS events
FROM app_events WHERE DATE '2024-03-31' - shard_date BETWEEN 0 AND 30 GROUP BY ALL
