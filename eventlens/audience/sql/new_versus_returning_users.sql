WITH days AS (
    SELECT DISTINCT user_pseudo_id AS id, date, in_window
    FROM log WHERE is_session AND user_pseudo_id IS NOT NULL AND date IS NOT NULL
),
classed AS (
    SELECT date,
        (SELECT bool_or(in_window) FROM days WHERE id = now.id AND date < now.date) AS earlier_inside
    FROM days AS now WHERE in_window
)
SELECT date, count(*) AS users, count(*) FILTER (earlier_inside IS NULL) AS new_users,
    count(*) FILTER (NOT earlier_inside) AS known_users,
    count(*) FILTER (earlier_inside) AS returning_users
FROM classed GROUP BY date
