SELECT shard_date, platform, event_name, per_session,
    round_even(per_session * 100, 0) / 100 AS shown
FROM (${stream_operation_rates})
