WITH bronze AS ${ingest_weather}
SELECT * FROM ${updated_history(weather_snapshot, bronze, time_readable, weather_order, 1559347200000)}
