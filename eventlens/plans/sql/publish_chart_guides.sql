WITH rates AS (${operation_rates}), purchases AS (${daily_purchases}), peaks(chart, name, peak) AS (
    SELECT 'operation_rates', 'ANDROID', max(events / sessions)
    FROM rates WHERE platform = 'ANDROID'
    UNION ALL
    SELECT 'operation_rates', 'IOS', max(events / sessions) FROM rates WHERE platform = 'IOS'
    UNION ALL SELECT 'daily_purchases', 'revenue_millions', max(revenue_millions) FROM purchases
    UNION ALL SELECT 'daily_purchases', 'conversion_rate', max(conversion_rate) FROM purchases
    UNION ALL SELECT 'daily_purchases', 'orders', max(orders) FROM purchases
)
SELECT *, '2024/03/01~2024/03/31' AS period FROM (
    SELECT chart, 'axis' AS kind, name, 0::DOUBLE AS low, 1.2 * peak AS high, NULL AS colour
    FROM peaks
    UNION ALL SELECT 'top_banners', 'legend', store, NULL, NULL, colour FROM store_styles
)
