SELECT * FROM ${enriched_readings(weather_snapshot)}
