WITH numbered AS (SELECT *, row_number() OVER () AS event FROM app_events)
SELECT shard_date, event_timestamp, event_name, user_pseudo_id, entry.key AS param_key,
    count(*)::INTEGER AS occurrences,
    count(DISTINCT [entry.value.string_value, entry.value.int_value::VARCHAR,
                    (entry.value.double_value + 0.0)::VARCHAR]) > 1 AS conflicting
FROM (SELECT *, unnest(event_params) AS entry FROM numbered)
WHERE (event_name = 'ecommerce_purchase' AND entry.key IN ('value', 'price'))
    OR (entry.key = 'content' AND event_name IN (
        'mt_home_banner_click', 'mt_home_promo_click', 'mt_home_product_click', 'UIOperation'))
GROUP BY event, shard_date, event_timestamp, event_name, user_pseudo_id, param_key
HAVING count(*) > 1
