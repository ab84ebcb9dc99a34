WITH logged AS (
    SELECT *,
        list_filter(event_params, lambda p: p.key = 'transaction_id')[1].value.string_value AS id
    FROM log WHERE is_order AND date IS NOT NULL
),
marked AS (
    SELECT *, id IS NULL OR 1 = row_number() OVER (
        PARTITION BY id ORDER BY event_timestamp, amount DESC NULLS LAST
    ) AS kept
    FROM logged
)
SELECT date, count(*) AS logged_orders, count(*) FILTER (kept) AS unique_orders,
    coalesce(sum(amount), 0) AS logged_revenue,
    coalesce(sum(amount) FILTER (kept), 0) AS unique_revenue
FROM marked GROUP BY date
