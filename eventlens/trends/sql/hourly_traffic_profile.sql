WITH hours AS (
    SELECT weekday::INTEGER AS weekday, hour::INTEGER AS hour,
        count(*) FILTER (is_session) AS sessions,
        count(*) FILTER (event_name = 'mt_home_banner_click') AS banner_clicks,
        count(*) FILTER (is_order) AS orders
    FROM (SELECT range AS weekday, unnest(range(24)) AS hour FROM range(1, 8))
    LEFT JOIN log ON isodow(local_time) = weekday AND hour(local_time) = hour
    GROUP BY ALL
)
SELECT *, orders / nullif(sessions, 0) AS conversion_rate,
    sessions / nullif(sum(sessions) OVER (PARTITION BY weekday), 0) AS session_share
FROM hours
