WITH shards AS (
    SELECT shard_date, count(*) FILTER (is_session) AS starts, count(*) FILTER (is_order) AS sales,
        coalesce(sum(amount) FILTER (is_order), 0) AS takings
    FROM log GROUP BY ALL
),
paired AS (
    SELECT past.* REPLACE (now.shard_date AS shard_date),
        now.shard_date - past.shard_date <= 30 AS recent
    FROM shards AS now JOIN shards AS past ON past.shard_date <= now.shard_date
)
SELECT shard_date, count(*) FILTER (recent) AS shards,
    sum(starts) FILTER (recent)::BIGINT AS sessions, sum(sales) FILTER (recent)::BIGINT AS orders,
    orders / nullif(sessions, 0) AS conversion_rate,
    sum(takings) FILTER (recent) AS revenue, sum(takings) AS revenue_to_date
FROM paired GROUP BY shard_date
