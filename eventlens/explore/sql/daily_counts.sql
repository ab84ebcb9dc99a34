SELECT date, count(*) AS session_starts, count(user_pseudo_id) AS with_user
FROM log WHERE is_session AND date IS NOT NULL GROUP BY date
