-- Each control row with its status and window. The feeds' own time columns are the only ones known.
WITH named AS (
    SELECT *,
        replace(timestamp_column_name, ' ', '_') AS time_column,
        list_sort([replace(trim(k), ' ', '_') FOR k IN string_split(key_columns, ',')]) AS key_names
    FROM meta_control_snapshot
)
SELECT source_table_name, time_column, extract_timestamp_from AS window_start,
    CASE WHEN time_column IS NOT NULL AND extract_range_in_days != 0
         THEN date_trunc('second', extract_timestamp_from) + to_days(extract_range_in_days)
    END AS window_end,
    CASE WHEN is_active IS NOT true THEN 'skipped'
         WHEN source_table_name = 'TRIPS' AND key_names = ['bikeid', 'starttime']
              AND coalesce(time_column, 'starttime') = 'starttime' THEN 'done'
         WHEN source_table_name = 'WEATHER' AND key_names = ['time_readable']
              AND coalesce(time_column, 'time_readable') = 'time_readable' THEN 'done'
         ELSE 'rejected'
    END AS status
FROM named
