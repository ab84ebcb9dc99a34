SELECT *, least(*COLUMNS(* EXCLUDE date)) > 0 AS complete
FROM (
    PIVOT (SELECT date, event_name FROM log WHERE date IS NOT NULL)
    ON event_name IN ('session_start', 'search', 'view_item', 'add_to_cart', 'begin_check',
                      'checkout_progress', 'ecommerce_purchase')
    USING count(*) GROUP BY date
)
WHERE session_start + search + view_item + add_to_cart + begin_check + checkout_progress
    + ecommerce_purchase > 0
