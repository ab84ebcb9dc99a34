WITH triples AS (
    SELECT DISTINCT user_pseudo_id, event_timestamp, event_name FROM app_events
    WHERE user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL AND event_name IS NOT NULL
),
moves AS (
    SELECT event_name AS from_event, lead(event_name) OVER timeline AS next_name,
        lead(event_timestamp) OVER timeline - event_timestamp AS pause,
        count(*) OVER (PARTITION BY event_name) AS departures
    FROM triples
    WINDOW timeline AS (PARTITION BY user_pseudo_id ORDER BY event_timestamp, event_name)
)
SELECT from_event, if(pause <= 1800000000, next_name, NULL) AS to_event, count(*) AS transitions,
    count(*) / max(departures) AS share,
    avg(pause) FILTER (pause <= 1800000000) / 1000000 AS mean_seconds
FROM moves GROUP BY from_event, to_event
