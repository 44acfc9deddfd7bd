WITH versions AS (
    SELECT *, lead(scd_start_timestamp) OVER (
        PARTITION BY starttime, bikeid ORDER BY scd_start_timestamp, scd_end_timestamp NULLS LAST)
        AS next_start
    FROM (SELECT *, count(*) AS copies FROM trips_snapshot GROUP BY ALL)
    WHERE starttime IS NOT NULL AND bikeid IS NOT NULL
)
SELECT starttime, bikeid, count(*) AS versions,
    count(*) FILTER (scd_is_current) AS current_versions,
    sum(copies - 1)::BIGINT AS repeated_rows,
    count(*) FILTER (scd_is_current = (scd_end_timestamp IS NOT NULL)) AS flag_conflicts,
    count(next_start) FILTER (scd_end_timestamp IS NULL OR scd_end_timestamp > next_start)
        AS overlap_count,
    count(*) FILTER (scd_end_timestamp < next_start) AS gap_count
FROM versions
GROUP BY starttime, bikeid
HAVING current_versions != 1 OR greatest(repeated_rows, flag_conflicts, overlap_count, gap_count) > 0
