-- Source rows as current versions; the arguments are the source, the key text and the stamp.
SELECT $2 || '-' || $3 AS scd_key, *,
    TIMESTAMP '2019-06-01' AS scd_start_timestamp,
    NULL::TIMESTAMP AS scd_end_timestamp,
    true AS scd_is_current
FROM $1
