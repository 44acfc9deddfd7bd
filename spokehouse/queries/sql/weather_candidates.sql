SELECT bike_id, start_time, time_readable, scd_dim_weather_id,
    date_diff('minute', date_trunc('minute', start_time), date_trunc('minute', time_readable))::INTEGER
        AS minute_diff
FROM ${all_trips} LEFT JOIN ${load_dim_weather}
    ON start_lat_bucket = city_lat_bucket AND start_lon_bucket = city_lon_bucket
    AND start_date = date_readable
    AND time_readable BETWEEN start_time - INTERVAL 31 MINUTE AND start_time + INTERVAL 31 MINUTE
