SELECT report, '2024/03/01~2024/03/31' AS period, row_count, coalesce(total, 0)::BIGINT AS total,
    report IN ('daily_purchases', 'top_banners') AS in_digest
FROM (
    SELECT 'daily_sessions', count(*), sum(sessions) FROM (${daily_sessions})
    UNION ALL SELECT 'home_marketing', count(*), sum(events) FROM (${home_marketing})
    UNION ALL SELECT 'operation_rates', count(*), sum(events) FROM (${operation_rates})
    UNION ALL SELECT 'search_sources', count(*), sum(searches) FROM (${search_sources})
    UNION ALL SELECT 'daily_purchases', count(*), sum(orders) FROM (${daily_purchases})
    UNION ALL SELECT 'top_banners', count(*), sum(clicks) FROM (${top_banners})
) AS reports(report, row_count, total)
