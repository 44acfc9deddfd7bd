WITH in_bronze AS (
    SELECT DISTINCT bike_id, start_time FROM ${cast_trips}
    WHERE bike_id IS NOT NULL AND start_time IS NOT NULL
),
in_staging AS (SELECT bike_id, start_time FROM ${stg_trips}),
items AS (
    SELECT ${read_time(starttime)} AS start_time, 'bronze' AS kind FROM bronze_trips
    UNION ALL SELECT ${read_time(starttime)}, if(scd_is_current, 'current', 'old') FROM trips_snapshot
    UNION ALL SELECT start_time, 'pair' FROM in_bronze
    UNION ALL SELECT start_time, 'staged' FROM in_staging
    UNION ALL SELECT start_time, 'lost' FROM (FROM in_bronze EXCEPT FROM in_staging)
    UNION ALL SELECT start_time, 'left' FROM (FROM in_staging EXCEPT FROM in_bronze)
)
SELECT start_time::DATE AS start_date,
    count(*) FILTER (kind = 'bronze') AS bronze_rows,
    count(*) FILTER (kind IN ('current', 'old')) AS history_rows,
    count(*) FILTER (kind = 'current') AS current_rows,
    count(*) FILTER (kind = 'pair') AS bronze_trip_count,
    count(*) FILTER (kind = 'staged') AS staged_trips,
    count(*) FILTER (kind = 'lost') AS only_in_bronze,
    count(*) FILTER (kind = 'left') AS only_in_staging
FROM items
GROUP BY ALL
