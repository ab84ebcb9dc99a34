SELECT date, user_pseudo_id, count(*) AS sessions, count(*) / max(in_day) AS share_of_day,
    max(in_hour) AS peak_hour_sessions
FROM (
    SELECT date, user_pseudo_id, count(*) OVER (PARTITION BY date) AS in_day,
        count(*) OVER (
            PARTITION BY date, user_pseudo_id ORDER BY event_timestamp
            RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING
        ) AS in_hour
    FROM log WHERE is_session AND user_pseudo_id IS NOT NULL AND date IS NOT NULL
)
GROUP BY date, user_pseudo_id HAVING sessions >= 10
