SELECT (floor(event_timestamp / 300000000)::BIGINT - back) * 300000000 AS window_start,
    count(*) FILTER (is_session) AS sessions, count(*) FILTER (is_order) AS orders,
    coalesce(sum(amount) FILTER (is_order), 0) AS revenue
FROM (
    SELECT event_timestamp, is_session, is_order, amount, unnest(range(12)) AS back
    FROM log WHERE (is_session OR is_order) AND event_timestamp IS NOT NULL
)
GROUP BY ALL
