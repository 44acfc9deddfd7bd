WITH versions AS (
    SELECT starttime, bikeid, scd_start_timestamp, ${trip_order} AS old
    FROM trips_snapshot
    WHERE starttime IS NOT NULL AND bikeid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY starttime, bikeid, scd_start_timestamp ORDER BY scd_key DESC, old DESC) = 1
),
pairs AS (
    SELECT old, lead(old) OVER (PARTITION BY starttime, bikeid ORDER BY scd_start_timestamp) AS new
    FROM versions
),
names AS (
    SELECT i, list_append(${trip_columns}, 'meta_filename')[i] AS column_name FROM range(1, 17) t(i)
)
SELECT column_name,
    count(*) FILTER (old[i] = '' AND new[i] != '') AS filled,
    count(*) FILTER (old[i] != '' AND new[i] = '') AS cleared,
    count(*) FILTER (old[i] != '' AND new[i] != '' AND old[i] != new[i]) AS altered,
    count(*) FILTER (old[i] = new[i]) AS unchanged
FROM names LEFT JOIN pairs ON new IS NOT NULL
WHERE column_name NOT IN ('starttime', 'bikeid')
GROUP BY column_name
