-- The current, typed trips of a history.
SELECT * EXCLUDE (raw),
    left('POINT(' || nullif(raw.start_station_longitude, '') || ' '
        || nullif(raw.start_station_latitude, '') || ')', 255) AS start_location,
    left('POINT(' || nullif(raw.end_station_longitude, '') || ' '
        || nullif(raw.end_station_latitude, '') || ')', 255) AS end_location,
    raw.scd_start_timestamp AS scd_start_timestamp
FROM ${typed_trips($1)}
WHERE raw.scd_is_current AND bike_id IS NOT NULL AND start_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY bike_id, start_time
    ORDER BY raw.scd_start_timestamp DESC, raw.scd_key DESC, raw.content DESC) = 1
