WITH starts AS (SELECT * FROM log WHERE in_window AND is_session AND date IS NOT NULL),
firsts AS (
    SELECT min(date) AS date FROM starts WHERE user_pseudo_id IS NOT NULL GROUP BY user_pseudo_id
)
SELECT date,
    (SELECT count(*) FROM firsts WHERE firsts.date = starts.date) AS new_users,
    count(user_pseudo_id) AS sessions
FROM starts GROUP BY date ORDER BY date OFFSET 2
