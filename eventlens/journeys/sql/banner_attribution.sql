WITH sales AS (SELECT *, row_number() OVER () AS sale_id FROM log WHERE is_order),
credited AS (
    SELECT click.topic, click.store, sale.amount
    FROM sales AS sale LEFT JOIN banner_clicks AS click
        ON click.user_pseudo_id = sale.user_pseudo_id
        AND sale.event_timestamp - click.event_timestamp BETWEEN 0 AND 86400000000
    QUALIFY 1 = row_number() OVER (
        PARTITION BY sale_id ORDER BY click.event_timestamp DESC, click.topic, click.store
    )
)
SELECT topic, store, count(*) AS orders, coalesce(sum(amount), 0) AS revenue
FROM credited GROUP BY ALL
