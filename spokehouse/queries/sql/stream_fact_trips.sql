WITH trips AS (
    SELECT * EXCLUDE (raw) FROM ${typed_trips(bronze_trips)}
    WHERE bike_id IS NOT NULL AND start_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY bike_id, start_time ORDER BY raw.meta_filename DESC, raw.content DESC) = 1
),
readings AS ${load_dim_weather}
SELECT * FROM ${trip_fact(trips, readings)}
