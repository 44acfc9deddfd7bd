-- The rows of a source query that its control row selects, given the table and its time column.
SELECT s.* FROM ${$1} s, ${snapshot_controls} c
WHERE c.source_table_name = '$2' AND c.status = 'done'
    AND (window_end IS NULL OR ${read_time($3)} BETWEEN window_start AND window_end)
