SELECT meta_filename, count(*) AS row_count,
    count(*) FILTER (NOT keyed) AS null_key_rows,
    count(DISTINCT (starttime, bikeid)) FILTER (keyed) AS distinct_keys,
    count(DISTINCT (starttime, bikeid)) FILTER (keyed AND last_file > meta_filename)
        AS superseded_keys,
    min(${read_time(starttime)}) AS first_start,
    max(${read_time(starttime)}) AS last_start
FROM (
    SELECT *, starttime IS NOT NULL AND bikeid IS NOT NULL AS keyed,
        max(meta_filename) OVER (PARTITION BY starttime, bikeid) AS last_file
    FROM bronze_trips
)
GROUP BY meta_filename
