SELECT bike_id, start_time, scd_dim_weather_id, trip_weather_time_diff AS minute_diff
FROM ${int_trips_weather}
WHERE match_kind != 'window'
