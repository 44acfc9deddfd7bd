SELECT bike_id, start_time, start_date, strftime(start_time, '%Y%m') AS start_time_year_month,
    start_time - INTERVAL 31 MINUTE AS start_time_min,
    start_time + INTERVAL 31 MINUTE AS start_time_max,
    trip_duration_min,
    strftime(TIMESTAMP '2000-01-01' + to_seconds(trip_duration_seconds), '%H:%M:%S') AS trip_duration,
    period_of_day, trip_distance_meters, start_lat_bucket, start_lon_bucket, age, gender
FROM ${all_trips}
