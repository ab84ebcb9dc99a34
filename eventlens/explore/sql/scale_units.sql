SELECT user_pseudo_id, event_timestamp / 1000000 AS epoch_seconds,
    amount / 1000000 AS amount_millions
FROM log WHERE is_order
