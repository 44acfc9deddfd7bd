WITH landed_trips AS ${stream_ingest_trip_files},
landed_weather AS ${ingest_weather},
trip_history AS ${first_versions(landed_trips, starttime || '-' || bikeid, 1559347200000)},
weather_history AS ${first_versions(landed_weather, time_readable, 1559347200000)},
trips AS ${staged_trips(trip_history)},
readings AS ${weather_dimension(weather_history)},
fact AS ${trip_fact(trips, readings)}
SELECT year, month, weather_main, sum(trip_count)::BIGINT AS total_trips,
    sum(trip_distance_sum_km) AS total_distance_km
FROM ${star(fact, readings)}
GROUP BY ALL
