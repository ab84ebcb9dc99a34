SELECT event_timestamp, user_pseudo_id,
    value_entry.double_value AS value_double, value_entry.int_value AS value_int,
    price_entry.double_value AS price_double, price_entry.int_value AS price_int, amount
FROM log WHERE is_order
