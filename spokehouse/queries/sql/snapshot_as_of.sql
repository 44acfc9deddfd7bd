SELECT * FROM trips_snapshot
WHERE starttime IS NOT NULL AND bikeid IS NOT NULL
    AND scd_start_timestamp <= TIMESTAMP '2019-02-19'
    AND (scd_end_timestamp IS NULL OR scd_end_timestamp > TIMESTAMP '2019-02-19')
QUALIFY row_number() OVER (
    PARTITION BY starttime, bikeid
    ORDER BY scd_start_timestamp DESC, scd_key DESC, ${trip_order} DESC,
        scd_end_timestamp DESC NULLS LAST, scd_is_current DESC) = 1
