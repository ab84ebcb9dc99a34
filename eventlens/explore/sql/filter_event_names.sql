SELECT shard_date, event_timestamp, event_name, user_pseudo_id, platform FROM app_events
WHERE event_name IN ('session_start', 'search', 'view_item', 'add_to_cart', 'begin_check',
                     'checkout_progress', 'ecommerce_purchase')
