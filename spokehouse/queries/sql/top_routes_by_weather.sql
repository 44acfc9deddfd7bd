SELECT weather_main,
    row_number() OVER (
        PARTITION BY weather_main ORDER BY count(*) DESC, start_station_id, end_station_id)::INTEGER
        AS route_rank,
    start_station_id, end_station_id, count(*) AS trips,
    avg(trip_duration_seconds) AS mean_duration_seconds
FROM ${all_matches}
WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
GROUP BY weather_main, start_station_id, end_station_id
QUALIFY route_rank <= 10
