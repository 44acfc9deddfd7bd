SELECT start_lat_bucket, start_lon_bucket, start_date,
    (SELECT count(*) FROM ${load_dim_weather}
     WHERE city_lat_bucket = start_lat_bucket AND city_lon_bucket = start_lon_bucket
        AND date_readable = start_date) AS readings,
    count(*) FILTER (match_kind = 'window') AS window_trips,
    count(*) FILTER (match_kind = 'day') AS day_trips,
    count(*) FILTER (match_kind = 'none') AS unmatched_trips
FROM ${all_matches}
GROUP BY start_lat_bucket, start_lon_bucket, start_date
