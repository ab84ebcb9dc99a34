SELECT shard_date, event_timestamp, event_name, user_pseudo_id, platform FROM log WHERE in_window
