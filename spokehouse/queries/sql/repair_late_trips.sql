WITH passed AS (
    FROM ${dedup_bronze_trips} b
    WHERE ${read_time(b.starttime)} <= (SELECT max(${read_time(h.starttime)}) FROM trips_snapshot h)
),
repaired AS ${updated_trips(passed)},
restaged AS ${staged_trips(repaired)},
keys AS (
    SELECT ${read_time(starttime)}::DATE AS start_date,
        count(*) FILTER (scd_key LIKE '%-1559347200000') AS new_keys,
        count(*) FILTER (scd_key LIKE '%-1559347200001') AS changed_keys
    FROM repaired
    GROUP BY ALL
    HAVING new_keys + changed_keys > 0
),
both_states AS (
    SELECT start_date, trip_distance_meters, 'before' AS state FROM ${all_trips}
    UNION ALL
    SELECT start_date, trip_distance_meters, 'after' FROM ${derived_trips(restaged)}
)
SELECT start_date, new_keys, changed_keys,
    count(*) FILTER (state = 'before') AS trips_before,
    count(*) FILTER (state = 'after') AS trips_after,
    sum(trip_distance_meters) FILTER (state = 'before') / 1000 AS km_before,
    sum(trip_distance_meters) FILTER (state = 'after') / 1000 AS km_after
FROM keys LEFT JOIN both_states USING (start_date)
GROUP BY ALL
