WITH selected AS ${configured_source(ingest_weather, WEATHER, time_readable)}
FROM ${updated_history(weather_snapshot, selected, time_readable, weather_order, 1559347200001)}
