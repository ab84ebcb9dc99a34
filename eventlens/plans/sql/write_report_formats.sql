SELECT unnest(['parquet', 'csv', 'json']) AS format, topic, store, clicks, colour
FROM (${count_by_keys}) LEFT JOIN store_styles USING (store)
