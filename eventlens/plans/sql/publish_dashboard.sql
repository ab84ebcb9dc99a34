SELECT chart, series, position, label, value::DOUBLE AS value, note, colour,
    '2024/03/01~2024/03/31' AS period
FROM (
    SELECT 'daily_sessions' AS chart, unnest(['new_users', 'sessions']) AS series,
        row_number() OVER (ORDER BY date) AS position, strftime(date, '%-m/%-d') AS label,
        unnest([new_users, sessions]) AS value, NULL AS note, NULL AS colour
    FROM (${daily_sessions})
    UNION ALL
    SELECT 'home_marketing', platform, dense_rank() OVER (ORDER BY category),
        coalesce(label, category), events, pct_of_sessions || '%', NULL
    FROM (${home_marketing})
    LEFT JOIN (SELECT DISTINCT category, label FROM (${marketing_category})) USING (category)
    UNION ALL
    SELECT 'operation_rates', platform, dense_rank() OVER (ORDER BY event_name),
        coalesce(label, event_name), per_session, NULL, NULL
    FROM (${operation_rates})
    UNION ALL
    SELECT 'search_sources', platform, rank, coalesce(label, '鍵盤輸入'), searches,
        printf('%.1f%%', share_pct), NULL
    FROM (${search_sources})
    LEFT JOIN (SELECT DISTINCT source, label FROM (${search_source})) USING (source)
    UNION ALL
    SELECT 'daily_purchases', unnest(['revenue_millions', 'orders', 'conversion_rate']),
        row_number() OVER (ORDER BY date), strftime(date, '%-m/%-d'),
        unnest([revenue_millions, orders, conversion_rate]),
        unnest([NULL, NULL, printf('%.2f%%', round_even(conversion_rate * 100 * 100, 0) / 100)]), NULL
    FROM (${daily_purchases})
    UNION ALL
    SELECT 'top_banners', store, rank, topic, clicks, NULL, colour FROM (${top_banners})
)
