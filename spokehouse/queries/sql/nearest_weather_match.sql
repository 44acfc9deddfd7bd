SELECT bike_id, start_time,
    CASE WHEN time_readable IS NULL THEN 'none'
         WHEN abs(epoch_ms(time_readable) - epoch_ms(start_time)) <= 31 * 60000 THEN 'window'
         ELSE 'day' END AS match_kind,
    scd_dim_weather_id, time_readable, weather_main,
    epoch_ms(time_readable) - epoch_ms(start_time) AS offset_ms
FROM ${all_trips} LEFT JOIN ${load_dim_weather}
    ON start_lat_bucket = city_lat_bucket AND start_lon_bucket = city_lon_bucket
    AND start_date = date_readable
QUALIFY row_number() OVER (PARTITION BY bike_id, start_time ORDER BY abs(offset_ms), time_readable) = 1
