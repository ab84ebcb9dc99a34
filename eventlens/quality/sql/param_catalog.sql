WITH numbered AS (
    SELECT *, row_number() OVER () AS event, count(*) OVER (PARTITION BY event_name) AS namesakes
    FROM app_events
)
SELECT event_name, entry.key AS param_key, count(*) AS entries, count(DISTINCT event) AS events,
    count(DISTINCT event) / max(namesakes) AS coverage,
    count(entry.value.string_value) AS strings, count(entry.value.int_value) AS ints,
    count(entry.value.double_value) AS doubles,
    count(DISTINCT entry.value.string_value) AS distinct_strings,
    max(length(entry.value.string_value))::INTEGER AS longest_string
FROM (SELECT *, unnest(event_params) AS entry FROM numbered)
WHERE entry.key IS NOT NULL
GROUP BY ALL
