FROM (${count_by_keys}) ORDER BY clicks, topic, store
