SELECT user_pseudo_id, started, max(event_timestamp) AS ended, count(*) AS events,
    count(*) FILTER (event_name = 'search') AS searches,
    count(*) FILTER (event_name = 'add_to_cart') AS carts,
    count(*) FILTER (is_order) AS orders, coalesce(sum(amount) FILTER (is_order), 0) AS revenue
FROM log
ASOF JOIN (SELECT DISTINCT user_pseudo_id AS id, event_timestamp AS started FROM log WHERE is_session)
    ON id = user_pseudo_id AND event_timestamp >= started
GROUP BY ALL
