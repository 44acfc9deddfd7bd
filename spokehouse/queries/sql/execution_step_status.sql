WITH steps AS (
    SELECT execution_id, step_name,
        first(step_status ORDER BY log_timestamp DESC, step_status) AS status,
        count(*) FILTER (step_status = 'STARTED') AS attempts,
        min(log_timestamp) FILTER (step_status = 'STARTED') AS started_at,
        if(status = 'STARTED', NULL, max(log_timestamp)) AS ended_at,
        first(additional_context ORDER BY log_timestamp DESC, additional_context DESC NULLS LAST)
            FILTER (step_status = 'FAILED') AS last_error
    FROM (SELECT DISTINCT * FROM meta_execution_log)
    WHERE execution_id IS NOT NULL AND step_status IN ('STARTED', 'FINISHED', 'FAILED')
    GROUP BY execution_id, step_name
)
SELECT * EXCLUDE (last_error),
    trunc((epoch_us(ended_at) - epoch_us(started_at)) / 1000)::BIGINT AS duration_ms, last_error
FROM steps
