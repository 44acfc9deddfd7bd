-- The current, typed readings of a history, one per time and per value of the second argument.
SELECT * EXCLUDE (raw) FROM ${typed_weather($1)}
WHERE raw.scd_is_current AND time_readable IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY time_readable, $2
    ORDER BY metadata_file_last_modified DESC NULLS LAST, metadata_file_row_number DESC NULLS LAST,
        raw.scd_key DESC, raw.content DESC) = 1
