WITH known AS (
    SELECT event_name, date, loaded_at, (DATE '2024-03-25' - date)::INTEGER AS age
    FROM log WHERE (is_session OR is_order) AND loaded_at < TIMESTAMP '2024-03-25'
),
recent AS (
    SELECT date, event_name, age, count(*) AS events,
        (
            SELECT avg((settled.loaded_at < settled.date + known.age)::INTEGER)
            FROM known AS settled
            WHERE settled.age >= 14 AND settled.event_name = known.event_name
        ) AS completeness
    FROM known WHERE age BETWEEN 0 AND 13 GROUP BY date, event_name, age
)
SELECT *, events / nullif(completeness, 0) AS projected FROM recent
