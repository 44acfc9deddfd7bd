WITH sightings AS (
    SELECT start_station_id AS station_id, start_station_name AS station_name,
        start_station_latitude AS latitude, start_station_longitude AS longitude, start_time, bike_id
    FROM ${stg_trips}
),
marked AS (
    SELECT *, (station_name, latitude, longitude) IS DISTINCT FROM
        lag((station_name, latitude, longitude))
            OVER (PARTITION BY station_id ORDER BY start_time, bike_id) AS opens
    FROM sightings
    WHERE COLUMNS(*) IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY station_id ORDER BY start_time, bike_id)
        AS version_no
    FROM marked
)
SELECT station_id, version_no, station_name, latitude, longitude, min(start_time) AS valid_from,
    lead(min(start_time)) OVER (PARTITION BY station_id ORDER BY version_no) AS valid_to,
    count(*) AS trips
FROM numbered
GROUP BY station_id, version_no, station_name, latitude, longitude
