SELECT * FROM ${breakdown(weather_main, total_trips DESC)}
