WITH contents AS (SELECT content, count(*) AS events FROM log GROUP BY ALL),
matches AS (FROM contents JOIN content_rules ON contains(content, needle)),
winners AS (SELECT content, rule_set, min(rule_id) AS winner FROM matches GROUP BY ALL),
contests AS (
    SELECT rule_id, winner, sum(events) AS events
    FROM matches JOIN winners USING (content, rule_set) GROUP BY ALL
)
SELECT rule_id, rule_set, needle, label, coalesce(sum(events), 0)::BIGINT AS matched,
    coalesce(sum(events) FILTER (winner = rule_id), 0)::BIGINT AS won,
    first(winner ORDER BY events DESC, winner) FILTER (winner <> rule_id) AS lost_to,
    CASE WHEN won > 0 THEN 'active' WHEN matched > 0 THEN 'shadowed' ELSE 'unused' END AS verdict
FROM content_rules LEFT JOIN contests USING (rule_id)
GROUP BY rule_id, rule_set, needle, label
