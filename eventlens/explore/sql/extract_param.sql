SELECT event_timestamp, event_name, found.string_value, found.int_value, found.double_value
FROM (
    SELECT *, list_filter(event_params, lambda p: p.key = 'content')[1].value AS found
    FROM app_events
)
