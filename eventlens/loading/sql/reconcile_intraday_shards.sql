WITH provisional AS (
    SELECT * EXCLUDE (event_date, loaded_at) FROM intraday_events
    WHERE shard_date IN (SELECT shard_date FROM app_events)
), closed AS (
    SELECT * EXCLUDE (event_date, loaded_at) FROM app_events
    WHERE shard_date IN (SELECT shard_date FROM intraday_events)
), marked AS (
    SELECT *, 'provisional' AS kind FROM provisional
    UNION ALL SELECT *, 'final' FROM closed
    UNION ALL SELECT *, 'confirmed' FROM (FROM provisional INTERSECT ALL FROM closed)
    UNION ALL SELECT *, 'withdrawn' FROM (FROM provisional EXCEPT ALL FROM closed)
    UNION ALL SELECT *, 'added' FROM (FROM closed EXCEPT ALL FROM provisional)
), keyed AS (
    SELECT *,
        list_filter(event_params, lambda p: p.key = 'value')[1].value AS v,
        list_filter(event_params, lambda p: p.key = 'price')[1].value AS w
    FROM marked
), priced AS (
    SELECT *,
        if(event_name = 'ecommerce_purchase', list_filter(
            [v.double_value, v.int_value::DOUBLE, w.double_value, w.int_value::DOUBLE],
            lambda x: NOT isnan(x) AND x <> 0
        )[1], NULL) AS amount
    FROM keyed
)
SELECT shard_date, event_name,
    count(*) FILTER (kind = 'provisional') AS provisional_rows,
    count(*) FILTER (kind = 'final') AS final_rows,
    count(*) FILTER (kind = 'confirmed') AS confirmed,
    count(*) FILTER (kind = 'withdrawn') AS withdrawn,
    count(*) FILTER (kind = 'added') AS added,
    coalesce(sum(amount) FILTER (kind = 'withdrawn'), 0) AS revenue_withdrawn,
    coalesce(sum(amount) FILTER (kind = 'added'), 0) AS revenue_added
FROM priced GROUP BY ALL
