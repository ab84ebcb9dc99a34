WITH labelled AS (
    SELECT rule_set, events, coalesce((
        SELECT arg_min(label, rule_id) FROM content_rules AS rule
        WHERE rule.rule_set = lists.rule_set AND contains(content, needle)
    ), 'Others') AS label
    FROM (SELECT content, count(*) AS events FROM log WHERE content IS NOT NULL GROUP BY ALL),
        (SELECT DISTINCT rule_set FROM content_rules) AS lists
)
SELECT rule_set, label, sum(events)::BIGINT AS events, count(*) AS contents
FROM labelled GROUP BY rule_set, label
