WITH RECURSIVE
channels AS (
    SELECT unnest(['mt_home_banner_click', 'mt_home_promo_click', 'mt_home_product_click', 'search'])
        AS channel
),
triples AS (
    SELECT DISTINCT user_pseudo_id, date, event_timestamp, event_name, is_order,
        min(event_timestamp) FILTER (is_order) OVER (PARTITION BY user_pseudo_id, date) AS bought
    FROM log
    WHERE user_pseudo_id IS NOT NULL AND date IS NOT NULL
        AND (is_order OR event_name IN (FROM channels))
),
paths AS (
    SELECT list_concat(
        ['start'],
        list(event_name ORDER BY event_timestamp, event_name)
            FILTER (NOT is_order AND (bought IS NULL OR event_timestamp <= bought)),
        [if(bought IS NULL, 'leave', 'buy')]
    ) AS path
    FROM triples GROUP BY user_pseudo_id, date, bought
),
moves AS (SELECT unnest(path[:-2]) AS here, unnest(path[2:]) AS there FROM paths),
chain AS (
    SELECT here, there, count(*) / sum(count(*)) OVER (PARTITION BY here) AS chance
    FROM moves GROUP BY here, there
),
-- Walk the chain until next to nothing is still under way.
walk(removed, here, mass) AS (
    SELECT channel, 'start', 1::DOUBLE FROM (FROM channels UNION ALL SELECT 'none')
    UNION ALL
    SELECT removed, there, sum(mass * chance) FROM walk JOIN chain USING (here)
    WHERE there <> removed AND mass > 1e-18 GROUP BY removed, there
),
buying AS (SELECT removed, sum(mass) AS chance FROM walk WHERE here = 'buy' GROUP BY removed),
effects AS (
    SELECT channel, (SELECT count(*) FROM moves WHERE here = channel) AS touches,
        1 - coalesce(chance, 0) / (SELECT chance FROM buying WHERE removed = 'none')
            AS removal_effect
    FROM channels LEFT JOIN buying ON removed = channel
)
SELECT *,
    (SELECT count(*) FROM moves WHERE there = 'buy') * removal_effect
        / nullif(sum(removal_effect) OVER (), 0) AS credited_conversions
FROM effects
