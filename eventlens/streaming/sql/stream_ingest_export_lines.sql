SELECT table_name, count(shard_date) AS loaded, count(*) - count(shard_date) AS quarantined,
    coalesce(sum(len(event_params)), 0)::BIGINT AS params, max(event_timestamp) AS latest_event
FROM export_lines LEFT JOIN delivered_events USING (line_id, table_name) GROUP BY table_name
