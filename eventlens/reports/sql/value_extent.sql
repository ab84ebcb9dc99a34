WITH days AS (${daily_purchases}),
rates AS (SELECT platform, events / nullif(sessions, 0) AS rate FROM (${operation_rates}))
SELECT min(event_timestamp) AS first_session, max(event_timestamp) AS last_session,
    (SELECT max(orders) FROM days) AS peak_orders,
    (SELECT max(conversion_rate) FROM days) AS peak_conversion_rate,
    (SELECT max(revenue_millions) FROM days) AS peak_revenue_millions,
    (SELECT max(rate) FROM rates WHERE platform = 'ANDROID') AS peak_android_rate,
    (SELECT max(rate) FROM rates WHERE platform = 'IOS') AS peak_ios_rate
FROM log WHERE in_window AND is_session
