SELECT shard_date, user_pseudo_id, topic FROM banner_clicks
