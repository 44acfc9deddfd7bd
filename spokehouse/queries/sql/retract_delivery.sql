WITH removed AS (FROM trips_snapshot WHERE meta_filename LIKE '20190225%'),
bereft AS (SELECT DISTINCT starttime, bikeid, true AS lost FROM removed WHERE scd_is_current),
remaining AS (
    SELECT * EXCLUDE (lost),
        lost IS NOT NULL AND NOT bool_or(scd_is_current) OVER (PARTITION BY starttime, bikeid)
            AND row_number() OVER (
                PARTITION BY starttime, bikeid
                ORDER BY scd_start_timestamp DESC, scd_key DESC, ${trip_order} DESC) = 1 AS restored
    FROM trips_snapshot LEFT JOIN bereft USING (starttime, bikeid)
    WHERE meta_filename IS NULL OR meta_filename NOT LIKE '20190225%'
),
corrected AS (SELECT * REPLACE (scd_is_current OR restored AS scd_is_current) FROM remaining),
restaged AS ${staged_trips(corrected)},
entries AS (
    SELECT ${read_time(starttime)} AS started, 'bronze' AS kind, NULL::DOUBLE AS meters
    FROM bronze_trips WHERE meta_filename LIKE '20190225%'
    UNION ALL
    SELECT ${read_time(starttime)}, 'history', NULL FROM removed
    UNION ALL
    SELECT ${read_time(starttime)}, 'restored', NULL FROM remaining WHERE restored
    UNION ALL
    SELECT start_time, 'before', NULL FROM ${stg_trips} WHERE start_time > TIMESTAMP '1900-01-01'
    UNION ALL
    SELECT start_time, 'after', trip_distance_meters
    FROM ${derived_trips(restaged)} WHERE start_time > TIMESTAMP '1900-01-01'
)
SELECT IF(started::DATE BETWEEN DATE '2018-01-01' AND DATE '2020-01-31',
          strftime(started, '%Y%m%d'), NULL) AS dim_date_id_trip,
    count(*) FILTER (kind = 'bronze') AS bronze_removed,
    count(*) FILTER (kind = 'history') AS history_removed,
    count(*) FILTER (kind = 'restored') AS restored_keys,
    count(*) FILTER (kind = 'before') AS trips_before,
    count(*) FILTER (kind = 'after') AS trips_after,
    sum(meters) / 1000 AS km_after
FROM entries
GROUP BY ALL
