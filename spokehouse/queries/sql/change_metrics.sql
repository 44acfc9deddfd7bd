WITH items AS (
    SELECT ${read_time(starttime)} AS t, change_type AS kind FROM ${detect_trip_changes}
    UNION ALL
    SELECT ${read_time(starttime)}, 'row' FROM trips_snapshot
)
SELECT window_side,
    count(*) FILTER (kind = 'row') AS history_rows,
    count(*) FILTER (kind = 'new') AS new_keys,
    count(*) FILTER (kind = 'changed') AS changed_keys,
    count(*) FILTER (kind = 'unchanged') AS unchanged_keys,
    count(*) FILTER (kind = 'missing') AS missing_keys
FROM (VALUES ('before'), ('inside'), ('after'), ('unreadable')) AS sides(window_side)
LEFT JOIN items ON window_side = ${window_side(t)}
GROUP BY window_side
