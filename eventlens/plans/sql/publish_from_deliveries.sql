WITH starting AS (
    SELECT * EXCLUDE (event_date, loaded_at),
        (shard_date, event_timestamp, event_name, user_pseudo_id) AS identity
    FROM (
        FROM app_events UNION ALL
        FROM intraday_events WHERE shard_date NOT IN (SELECT shard_date FROM app_events)
    )
), winners AS (
    SELECT shard_date, event_timestamp, event_name, user_pseudo_id, platform, event_params,
        (shard_date, event_timestamp, event_name, user_pseudo_id) AS identity
    FROM delivered_events
    QUALIFY row_number() OVER (
        PARTITION BY shard_date, event_timestamp, event_name, user_pseudo_id ORDER BY line_id DESC
    ) = 1
), marked AS (
    SELECT *, false AS is_delivered, EXISTS (
        FROM winners WHERE winners.identity IS NOT DISTINCT FROM starting.identity
    ) AS is_replaced
    FROM starting
    UNION ALL SELECT *, true, false FROM winners
), judged AS (
    SELECT *,
        NOT is_replaced AND row_number() OVER (
            PARTITION BY is_replaced, event_timestamp, event_name, user_pseudo_id, platform,
                event_params
            ORDER BY shard_date
        ) = 1 AS is_clean,
        list_filter(event_params, lambda p: p.key = 'value')[1].value AS v,
        list_filter(event_params, lambda p: p.key = 'price')[1].value AS w
    FROM marked
)
SELECT shard_date,
    if(shard_date IN (SELECT shard_date FROM app_events), 'final', 'provisional') AS status,
    count(*) FILTER (NOT is_delivered) AS rows_in,
    count(*) FILTER (is_replaced) AS replaced,
    count(*) FILTER (is_delivered) AS delivered,
    count(*) FILTER (NOT is_replaced AND NOT is_clean) AS copies,
    count(*) FILTER (is_clean) AS events,
    count(*) FILTER (is_clean AND event_name = 'session_start') AS sessions,
    count(*) FILTER (is_clean AND event_name = 'ecommerce_purchase') AS orders,
    coalesce(sum(list_filter(
        [v.double_value, v.int_value::DOUBLE, w.double_value, w.int_value::DOUBLE],
        lambda x: NOT isnan(x) AND x <> 0
    )[1]) FILTER (is_clean AND event_name = 'ecommerce_purchase'), 0) AS revenue
FROM judged GROUP BY shard_date
