FROM (${align_daily_series})
