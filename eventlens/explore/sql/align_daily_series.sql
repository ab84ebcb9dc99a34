SELECT date, count(user_pseudo_id) FILTER (nth = 1) AS new_users, count(user_pseudo_id) AS sessions
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) AS nth
    FROM log WHERE is_session AND date IS NOT NULL
)
GROUP BY date
