SELECT time_zone,
    (make_timestamp(event_timestamp) AT TIME ZONE 'UTC' AT TIME ZONE time_zone)::DATE AS date,
    count(*) FILTER (is_session) AS sessions, count(*) FILTER (is_order) AS orders,
    coalesce(sum(amount) FILTER (is_order), 0) AS revenue
FROM (
    SELECT event_timestamp, is_session, is_order, amount,
        unnest(['UTC', 'Asia/Taipei', 'Asia/Kathmandu', 'Europe/Berlin', 'America/New_York'])
            AS time_zone
    FROM log WHERE (is_session OR is_order) AND event_timestamp IS NOT NULL
)
GROUP BY ALL
