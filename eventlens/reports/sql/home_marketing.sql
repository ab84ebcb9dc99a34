WITH counted AS (
    SELECT category, platform FROM home_clicks WHERE in_window
    UNION ALL
    SELECT event_name, platform FROM log WHERE in_window AND is_session
),
baseline AS (SELECT nullif(count(*), 0) FROM counted WHERE category = 'session_start')
SELECT category, platform, events, category_events,
    if(category = 'session_start', NULL,
       round_even(category_events / (FROM baseline) * 100 * 100, 0) / 100) AS pct_of_sessions
FROM (SELECT category, platform, count(*) AS events FROM counted GROUP BY ALL)
JOIN (SELECT category, count(*) AS category_events FROM counted GROUP BY ALL) USING (category)
