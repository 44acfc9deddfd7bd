SELECT * EXCLUDE (raw) FROM ${typed_weather(weather_feed)}
