SELECT bike_id, start_time, dim_date_id_trip, match_kind, scd_dim_weather_id, time_readable,
    date_diff('minute', date_trunc('minute', start_time), date_trunc('minute', time_readable))::INTEGER
        AS trip_weather_time_diff
FROM ${all_matches}
