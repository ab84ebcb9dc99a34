WITH pauses AS (
    SELECT *, event_timestamp - lag(event_timestamp) OVER (
        PARTITION BY user_pseudo_id ORDER BY event_timestamp
    ) AS pause
    FROM log WHERE user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (
        PARTITION BY user_pseudo_id ORDER BY event_timestamp
    ) AS visit
    FROM pauses
)
SELECT user_pseudo_id, min(event_timestamp) AS started, max(event_timestamp) AS ended,
    count(*) AS events, count(*) FILTER (is_session) AS session_starts
FROM numbered GROUP BY user_pseudo_id, visit
