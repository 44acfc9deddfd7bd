SELECT started_at::DATE AS run_date, step_name,
    count(*) FILTER (status = 'FINISHED') AS finished_runs,
    count(*) FILTER (status = 'FAILED') AS failed_runs,
    count(*) FILTER (status = 'STARTED') AS open_runs,
    count(*) FILTER (attempts > 1) AS retried_runs,
    median(duration_ms::DOUBLE) FILTER (status = 'FINISHED') AS median_ms,
    max(duration_ms) FILTER (status = 'FINISHED') AS max_ms
FROM ${execution_step_status}
GROUP BY ALL
