SELECT week_start, platform, orders, amounts[1] AS lowest,
    amounts[ceil(25 * orders / 100)::BIGINT] AS p25,
    amounts[ceil(50 * orders / 100)::BIGINT] AS p50,
    amounts[ceil(90 * orders / 100)::BIGINT] AS p90,
    amounts[ceil(99 * orders / 100)::BIGINT] AS p99,
    amounts[-1] AS highest
FROM (
    SELECT shard_week AS week_start, platform, count(*) AS orders,
        list(amount ORDER BY amount) AS amounts
    FROM log WHERE is_order AND amount IS NOT NULL GROUP BY ALL
)
