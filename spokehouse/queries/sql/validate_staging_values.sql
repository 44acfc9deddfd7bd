WITH checks AS (
    SELECT 'trips_snapshot' AS table_name, raw.scd_is_current AS counted,
        unnest(['tripduration', 'starttime', 'stoptime', 'start_station_id', 'end_station_id',
            'start_station_latitude', 'start_station_longitude', 'end_station_latitude',
            'end_station_longitude', 'bikeid', 'birth_year', 'gender']) AS column_name,
        unnest([raw.tripduration, raw.starttime, raw.stoptime, raw.start_station_id,
            raw.end_station_id, raw.start_station_latitude, raw.start_station_longitude,
            raw.end_station_latitude, raw.end_station_longitude, raw.bikeid, raw.birth_year,
            raw.gender]) AS sent,
        unnest([trip_duration_seconds IS NULL, start_time IS NULL, stop_time IS NULL,
            start_station_id IS NULL, end_station_id IS NULL, start_station_latitude IS NULL,
            start_station_longitude IS NULL, end_station_latitude IS NULL,
            end_station_longitude IS NULL, bike_id IS NULL, birth_year IS NULL,
            gender_code IS NULL]) AS lost
    FROM (SELECT 1) LEFT JOIN ${typed_trips(trips_snapshot)} ON true
    UNION ALL
    SELECT 'weather_snapshot', raw.scd_is_current,
        unnest(['time_readable', 'metadata_file_last_modified', 'city_id', 'humidity',
            'metadata_file_row_number', 'city_latitude', 'city_longitude', 'temperature',
            'pressure', 'wind_speed', 'wind_deg']),
        unnest([raw.time_readable, raw.metadata_file_last_modified, raw.city_id, raw.humidity,
            raw.metadata_file_row_number, raw.city_latitude, raw.city_longitude, raw.temperature,
            raw.pressure, raw.wind_speed, raw.wind_deg]),
        unnest([time_readable IS NULL, metadata_file_last_modified IS NULL, city_id IS NULL,
            humidity IS NULL, metadata_file_row_number IS NULL, city_latitude IS NULL,
            city_longitude IS NULL, temperature IS NULL, pressure IS NULL, wind_speed IS NULL,
            wind_deg IS NULL])
    FROM (SELECT 1) LEFT JOIN ${typed_weather(weather_snapshot)} ON true
)
SELECT table_name, column_name,
    count(*) FILTER (counted AND coalesce(sent, '') = '') AS missing_values,
    count(*) FILTER (counted AND sent != '' AND lost) AS unreadable_values,
    count(*) FILTER (counted AND NOT lost) AS readable_values,
    min(sent) FILTER (counted AND sent != '' AND lost) AS example
FROM checks
GROUP BY ALL
