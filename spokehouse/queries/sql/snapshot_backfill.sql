WITH RECURSIVE starts AS (SELECT ${read_time(starttime)} AS t FROM ${dedup_bronze_trips}),
runs AS (
    SELECT 0 AS run_no, NULL::TIMESTAMP AS window_start, TIMESTAMP '2019-01-01' AS next_from
    UNION ALL
    SELECT run_no + 1, next_from, coalesce(
        (SELECT max(t) FROM starts
         WHERE t BETWEEN next_from AND date_trunc('second', next_from) + INTERVAL 30 DAY),
        next_from)
    FROM runs
    WHERE window_start IS DISTINCT FROM next_from
),
windows AS (
    SELECT *, date_trunc('second', window_start) + INTERVAL 30 DAY AS window_end
    FROM runs WHERE run_no > 0
)
SELECT run_no, window_start, window_end,
    (SELECT count(*) FROM starts
     WHERE t <= window_end AND (t > window_start OR t = window_start AND run_no = 1)) AS new_keys,
    next_from,
    (SELECT count(*) FROM starts WHERE t > window_end) AS keys_beyond
FROM windows
