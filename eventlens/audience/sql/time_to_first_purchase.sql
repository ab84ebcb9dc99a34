WITH starts AS (
    SELECT user_pseudo_id AS id, min(event_timestamp) AS started, min(date) AS first_date
    FROM log WHERE is_session AND user_pseudo_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL
),
waits AS (
    SELECT first_date, (
        SELECT min(event_timestamp) - started FROM log
        WHERE is_order AND user_pseudo_id = id AND event_timestamp >= started
    ) / 3600000000 AS waited
    FROM starts
)
SELECT first_date, count(*) AS users, count(waited) AS buyers,
    count(*) FILTER (waited <= 24) AS buyers_1d, count(*) FILTER (waited <= 168) AS buyers_7d,
    median(waited) AS median_hours
FROM waits GROUP BY first_date
