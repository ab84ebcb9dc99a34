WITH starts AS (
    SELECT user_pseudo_id, local_week
    FROM log WHERE is_session AND user_pseudo_id IS NOT NULL AND date IS NOT NULL
),
members AS (SELECT user_pseudo_id, min(local_week) AS cohort_week FROM starts GROUP BY ALL),
cohorts AS (SELECT cohort_week, count(*) AS cohort_users FROM members GROUP BY ALL)
SELECT cohort_week, ((local_week - cohort_week) // 7)::INTEGER AS weeks_since,
    count(DISTINCT user_pseudo_id) AS active_users, cohort_users,
    active_users / cohort_users AS retention
FROM starts JOIN members USING (user_pseudo_id) JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, weeks_since, cohort_users
