WITH sent AS (FROM ${cast_trips} WHERE bike_id IS NOT NULL AND start_time IS NOT NULL)
SELECT bike_id, max(start_time) AS mark, count(*) AS row_count,
    count(*) FILTER (EXISTS (
        FROM sent e
        WHERE e.bike_id = s.bike_id AND e.meta_filename < s.meta_filename
            AND e.start_time >= s.start_time)) AS late_rows,
    max(meta_filename) AS last_file
FROM sent s
GROUP BY bike_id
