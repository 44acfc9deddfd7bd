WITH files AS (
    SELECT DISTINCT file_path, file_name, accepted,
        (SELECT count(*) FROM bronze_trips WHERE meta_filename = file_name) AS bronze_rows
    FROM ${landing_lines}
),
classified AS (
    SELECT file_path, file_name, bronze_rows,
        CASE WHEN bronze_rows > 0 OR EXISTS (
                 FROM meta_execution_log
                 WHERE step_status = 'LOADED' AND additional_context = file_name || ' loaded.')
             THEN 'loaded'
             WHEN accepted THEN 'pending'
             ELSE 'rejected'
        END AS status
    FROM files
)
SELECT *,
    if(status = 'pending', dense_rank() OVER (PARTITION BY status ORDER BY file_name), NULL)
        AS load_order
FROM classified
