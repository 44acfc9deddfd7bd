WITH versions AS (
    FROM bronze_trips
    WHERE starttime IS NOT NULL AND bikeid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY starttime, bikeid, meta_filename ORDER BY ${trip_order} DESC) = 1
)
SELECT *, (row_number() OVER by_file)::INTEGER AS version_no,
    lead(meta_filename) OVER by_file AS replaced_by_file,
    replaced_by_file IS NULL AS scd_is_current
FROM versions
WINDOW by_file AS (PARTITION BY starttime, bikeid ORDER BY meta_filename)
