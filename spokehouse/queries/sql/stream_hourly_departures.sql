SELECT start_station_id, date_trunc('hour', start_time) AS hour_start,
    count(DISTINCT (bike_id, start_time)) AS departures, max(start_time) AS last_start
FROM ${cast_trips}
WHERE bike_id IS NOT NULL AND start_time IS NOT NULL
GROUP BY ALL
