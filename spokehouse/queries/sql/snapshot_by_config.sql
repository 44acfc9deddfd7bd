WITH versions AS (
    SELECT 'TRIPS' AS name, scd_key, scd_start_timestamp, ${read_time(starttime)} AS at_time
    FROM ${refreshed_trips}
    UNION ALL
    SELECT 'WEATHER', scd_key, scd_start_timestamp, ${read_time(time_readable)}
    FROM ${refreshed_weather}
),
counted AS (
    SELECT source_table_name,
        count(*) FILTER (scd_key LIKE '%-1559347200000') AS new_keys,
        count(*) FILTER (scd_key LIKE '%-1559347200001') AS changed_keys,
        count(scd_key) AS history_rows,
        coalesce(max(at_time) FILTER (time_column IS NOT NULL), window_start) AS next_from,
        coalesce(next_from <= window_start, false) AS stalled
    FROM ${snapshot_controls} LEFT JOIN versions ON name = source_table_name
    WHERE status = 'done'
    GROUP BY source_table_name, window_start
)
SELECT source_table_name, status, new_keys, changed_keys, history_rows, next_from, stalled
FROM ${snapshot_controls} LEFT JOIN counted USING (source_table_name)
