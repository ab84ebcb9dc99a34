"""Report metrics over the full event log, by week, hour, platform and time zone."""
