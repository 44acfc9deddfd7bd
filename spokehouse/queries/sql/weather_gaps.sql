WITH gaps AS (
    SELECT city_lat_bucket, city_lon_bucket, time_readable AS gap_start,
        lead(time_readable) OVER (
            PARTITION BY city_lat_bucket, city_lon_bucket ORDER BY time_readable) AS gap_end
    FROM ${load_dim_weather}
    WHERE city_lat_bucket IS NOT NULL AND city_lon_bucket IS NOT NULL
    QUALIFY gap_end > gap_start + INTERVAL 62 MINUTE
)
SELECT gaps.*, count(bike_id) AS uncovered_trips
FROM gaps LEFT JOIN ${all_trips}
    ON start_lat_bucket = city_lat_bucket AND start_lon_bucket = city_lon_bucket
    AND start_time > gap_start + INTERVAL 31 MINUTE AND start_time < gap_end - INTERVAL 31 MINUTE
GROUP BY ALL
