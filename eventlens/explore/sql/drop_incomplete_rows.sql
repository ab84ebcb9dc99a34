SELECT date, event_name, platform, content FROM home_clicks
