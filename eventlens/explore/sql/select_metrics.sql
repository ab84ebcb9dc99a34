SELECT platform, event_name, count(*) AS events
FROM (FROM reported_actions UNION ALL FROM counted_actions WHERE is_session) GROUP BY ALL
