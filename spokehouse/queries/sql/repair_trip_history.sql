WITH kept AS (
    FROM trips_snapshot
    WHERE starttime IS NOT NULL AND bikeid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY starttime, bikeid, scd_start_timestamp
        ORDER BY scd_key DESC, ${trip_order} DESC, scd_end_timestamp DESC NULLS LAST,
            scd_is_current DESC) = 1
),
linked AS (
    SELECT *,
        lead(scd_start_timestamp) OVER (
            PARTITION BY starttime, bikeid ORDER BY scd_start_timestamp) AS next_start
    FROM kept
)
SELECT * EXCLUDE (next_start)
        REPLACE (next_start AS scd_end_timestamp, next_start IS NULL AS scd_is_current),
    linked.scd_end_timestamp IS DISTINCT FROM next_start
        OR linked.scd_is_current != (next_start IS NULL) AS repaired
FROM linked
