WITH timed AS (
    SELECT *, user_pseudo_id AS who, event_timestamp::HUGEINT AS moment
    FROM log WHERE user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL
), crashes AS (
    SELECT DISTINCT who, moment, platform, string_split(
        list_filter(event_params, lambda p: p.key = 'trace')[1].value.string_value, chr(10)
    )[1] AS signature
    FROM timed WHERE event_name = 'app_exception'
), stepped AS (
    SELECT *, (
        SELECT max(moment) FROM timed
        WHERE who = c.who AND event_name IN ('begin_check', 'checkout_progress')
            AND moment BETWEEN c.moment - 1800000000 AND c.moment
    ) AS step
    FROM crashes c
), judged AS (
    SELECT *,
        step IS NOT NULL AND NOT EXISTS (
            FROM timed WHERE who = c.who AND is_order AND moment BETWEEN c.step AND c.moment
        ) AS broke,
        EXISTS (
            FROM timed WHERE who = c.who AND is_order AND moment - c.moment BETWEEN 0 AND 1800000000
        ) AS recovered
    FROM stepped c
)
SELECT platform, signature, count(*) AS crashes, count(DISTINCT who) AS users,
    min(moment)::BIGINT AS first_seen, max(moment)::BIGINT AS last_seen,
    count(*) FILTER (broke) AS in_checkout,
    count(*) FILTER (broke AND NOT recovered) AS not_recovered
FROM judged GROUP BY ALL
