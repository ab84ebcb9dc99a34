SELECT shard_date, date, event_name, in_window FROM log WHERE is_session OR (is_order AND in_window)
