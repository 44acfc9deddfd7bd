WITH stored AS ${load_dim_weather},
arrived AS ${bronze_dimension},
candidates AS (
    SELECT bike_id, start_time, dim_date_id_trip, scd_dim_weather_id AS id, time_readable,
        abs(epoch_ms(time_readable) - epoch_ms(start_time)) > 31 * 60000 AS distant,
        merge_action IS DISTINCT FROM 'inserted' AS known_before
    FROM ${all_trips} JOIN ${merged_dimension(stored, arrived, NULL, <>)}
        ON start_lat_bucket = city_lat_bucket AND start_lon_bucket = city_lon_bucket
        AND start_date = date_readable
)
SELECT bike_id, start_time, dim_date_id_trip,
    first(id ORDER BY distant, time_readable, id) FILTER (known_before) AS old_weather_id,
    first(id ORDER BY distant, time_readable, id) AS new_weather_id
FROM candidates
GROUP BY bike_id, start_time, dim_date_id_trip
HAVING old_weather_id IS DISTINCT FROM new_weather_id
