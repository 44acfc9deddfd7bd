SELECT * FROM ${compared_keys(
    ingest_weather, weather_snapshot, time_readable, weather_order, weather_columns)}
