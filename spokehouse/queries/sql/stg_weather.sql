SELECT * FROM ${staged_weather(weather_snapshot, 0)}
