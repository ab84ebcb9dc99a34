WITH weeks AS (
    SELECT shard_week AS week_start, platform,
        count(*) FILTER (is_session) AS sessions, count(*) FILTER (is_order) AS orders
    FROM log GROUP BY ALL HAVING sessions > 0
),
figures AS (
    SELECT *, sessions / sum(sessions) OVER (PARTITION BY week_start) AS share,
        orders / sessions AS rate
    FROM weeks
),
compared AS (
    SELECT week_start, platform FROM weeks WHERE week_start - 7 IN (SELECT week_start FROM weeks)
    UNION
    SELECT week_start + 7, platform FROM weeks WHERE week_start + 7 IN (SELECT week_start FROM weeks)
)
SELECT c.week_start, c.platform,
    coalesce(b.share, 0) AS share_before, coalesce(a.share, 0) AS share_after,
    coalesce(b.rate, 0) AS rate_before, coalesce(a.rate, 0) AS rate_after,
    (share_after - share_before) * rate_before AS mix_effect,
    share_after * (rate_after - rate_before) AS rate_effect
FROM compared AS c
LEFT JOIN figures AS a ON a.week_start = c.week_start AND a.platform IS NOT DISTINCT FROM c.platform
LEFT JOIN figures AS b
    ON b.week_start = c.week_start - 7 AND b.platform IS NOT DISTINCT FROM c.platform
