-- Derived trips with their reading, found by ranking every reading of the same place and day.
WITH chosen AS (
    SELECT t.bike_id, t.start_time, w.scd_dim_weather_id, w.time_readable, w.weather_main,
        w.temperature_celsius,
        abs(epoch_ms(w.time_readable) - epoch_ms(t.start_time)) <= 31 * 60000 AS timely
    FROM $1 t JOIN $2 w
        ON start_lat_bucket = city_lat_bucket AND start_lon_bucket = city_lon_bucket
        AND start_date = date_readable
    QUALIFY row_number() OVER (
        PARTITION BY t.bike_id, t.start_time
        ORDER BY timely DESC, w.time_readable, w.scd_dim_weather_id) = 1
)
SELECT *, CASE timely WHEN true THEN 'window' WHEN false THEN 'day' ELSE 'none' END AS match_kind
FROM $1 LEFT JOIN chosen USING (bike_id, start_time)
