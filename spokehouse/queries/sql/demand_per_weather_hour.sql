WITH rides AS (
    SELECT start_lat_bucket AS lat_bucket, start_lon_bucket AS lon_bucket,
        date_trunc('hour', start_time) AS hour_start, bike_id
    FROM ${all_trips}
),
observed AS (
    SELECT city_lat_bucket AS lat_bucket, city_lon_bucket AS lon_bucket,
        date_trunc('hour', time_readable) AS hour_start, weather_main
    FROM ${load_dim_weather}
    QUALIFY row_number() OVER (
        PARTITION BY lat_bucket, lon_bucket, hour_start ORDER BY time_readable) = 1
)
SELECT lat_bucket, lon_bucket, weather_main, count(DISTINCT hour_start) AS observed_hours,
    count(bike_id) AS trips, count(bike_id) / count(DISTINCT hour_start) AS trips_per_hour
FROM (FROM observed SEMI JOIN rides USING (lat_bucket, lon_bucket))
LEFT JOIN rides USING (lat_bucket, lon_bucket, hour_start)
GROUP BY ALL
