WITH starts AS (
    SELECT request_id, date, user_pseudo_id,
        row_number() OVER (PARTITION BY request_id, user_pseudo_id ORDER BY event_timestamp) AS nth
    FROM request_windows JOIN log ON shard_date BETWEEN first_shard AND last_shard
    WHERE is_session AND date IS NOT NULL
)
SELECT request_id, date,
    count(user_pseudo_id) FILTER (nth = 1) AS new_users, count(user_pseudo_id) AS sessions
FROM starts GROUP BY request_id, date
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY date) > 2
