SELECT DISTINCT execution_id, step_name, log_timestamp AS started_at,
    log_timestamp + INTERVAL 12 HOUR AS deadline
FROM meta_execution_log s
WHERE step_status = 'STARTED' AND execution_id IS NOT NULL AND step_name IS NOT NULL
    AND log_timestamp + INTERVAL 12 HOUR < (SELECT max(log_timestamp) FROM meta_execution_log)
    AND NOT EXISTS (
        FROM meta_execution_log e
        WHERE e.execution_id = s.execution_id AND e.step_name = s.step_name
            AND e.step_status IN ('FINISHED', 'FAILED')
            AND e.log_timestamp BETWEEN s.log_timestamp AND s.log_timestamp + INTERVAL 12 HOUR)
