WITH journeys AS (
    SELECT platform, list({'name': event_name, 'time': event_timestamp}) AS seen
    FROM log WHERE user_pseudo_id IS NOT NULL AND platform IS NOT NULL AND date IS NOT NULL
    GROUP BY user_pseudo_id, platform, date
),
viewed AS (
    SELECT *, list_min([e.time FOR e IN seen IF e.name = 'view_item']) AS t1 FROM journeys
),
carted AS (
    SELECT *, list_min([e.time FOR e IN seen IF e.name = 'add_to_cart' AND e.time >= t1]) AS t2
    FROM viewed WHERE t1 IS NOT NULL
),
begun AS (
    SELECT *, list_min([e.time FOR e IN seen IF e.name = 'begin_check' AND e.time >= t2]) AS t3
    FROM carted
),
progressed AS (
    SELECT *, list_min([e.time FOR e IN seen IF e.name = 'checkout_progress' AND e.time >= t3]) AS t4
    FROM begun
),
bought AS (
    SELECT *, list_min([e.time FOR e IN seen IF e.name = 'ecommerce_purchase' AND e.time >= t4]) AS t5
    FROM progressed
),
reached AS (
    SELECT platform, [count(t1), count(t2), count(t3), count(t4), count(t5)] AS counts
    FROM bought GROUP BY platform
)
SELECT platform, step,
    ['view_item', 'add_to_cart', 'begin_check', 'checkout_progress', 'ecommerce_purchase'][step]
        AS event_name,
    counts[step] AS journeys, counts[step] / nullif(counts[step - 1], 0) AS step_rate
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS step FROM reached)
