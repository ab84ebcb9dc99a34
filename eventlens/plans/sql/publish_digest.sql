SELECT *, '2024/03/01~2024/03/31' AS period, '2024/3/31' AS issued
FROM (
    SELECT 'daily_purchases' AS section, row_number() OVER (ORDER BY date) AS position,
        month(date) || '/' || day(date) AS label, orders AS figure,
        printf('%d.%02d%%', points // 100, points % 100) AS note
    FROM (
        SELECT *, round_even(10000 * orders / sessions, 0)::BIGINT AS points
        FROM (${daily_purchases})
    )
    UNION ALL
    SELECT 'top_banners', rank, topic, clicks, store FROM (${top_banners})
)
