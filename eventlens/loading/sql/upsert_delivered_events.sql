WITH versions AS (
    FROM (FROM app_events UNION ALL BY NAME FROM delivered_events)
    QUALIFY rank() OVER (
        PARTITION BY shard_date, event_timestamp, event_name, user_pseudo_id
        ORDER BY line_id DESC NULLS LAST
    ) = 1
),
priced AS (
    SELECT *,
        list_filter(event_params, lambda p: p.key = 'value')[1].value AS v,
        list_filter(event_params, lambda p: p.key = 'price')[1].value AS w
    FROM versions
)
SELECT shard_date, platform, count(*) AS events, count(line_id) AS delivered,
    coalesce(sum(list_filter(
        [v.double_value, v.int_value::DOUBLE, w.double_value, w.int_value::DOUBLE],
        lambda x: NOT isnan(x) AND x <> 0
    )[1]) FILTER (event_name = 'ecommerce_purchase'), 0) AS revenue
FROM priced GROUP BY shard_date, platform
