FROM (${pivot_counts})
UNION ALL
SELECT event_name, count(*) FILTER (platform = 'ANDROID'), count(*) FILTER (platform = 'IOS'),
    count(*) FILTER (platform NOT IN ('ANDROID', 'IOS'))
FROM log WHERE is_session AND platform IS NOT NULL GROUP BY event_name
