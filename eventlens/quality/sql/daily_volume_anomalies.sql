WITH grid AS (
    SELECT date, unnest(['session_start', 'search', 'view_item', 'add_to_cart', 'begin_check',
                         'checkout_progress', 'ecommerce_purchase']) AS event_name
    FROM (SELECT DISTINCT shard_date AS date FROM app_events)
),
volumes AS (
    SELECT date, event_name, count(event_timestamp) AS events
    FROM grid LEFT JOIN log USING (date, event_name) GROUP BY ALL
),
compared AS (
    SELECT *, median(events::DOUBLE) OVER (PARTITION BY event_name, isodow(date)) AS expected
    FROM volumes
)
SELECT *,
    if(abs(events - expected) > expected / 4 AND (events - expected) ** 2 > 16 * expected,
       if(events > expected, 'high', 'low'), 'normal') AS verdict
FROM compared
