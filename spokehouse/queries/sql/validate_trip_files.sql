SELECT file_path, accepted,
    coalesce(array_to_string([c FOR c IN ${trip_columns} IF c NOT IN header], ','), '')
        AS missing_columns,
    coalesce(array_to_string([c FOR c IN header IF NOT list_contains(${trip_columns}, c)], ','), '')
        AS unknown_columns,
    count(*) FILTER (kind = 'empty') AS empty_lines,
    count(*) FILTER (kind = 'malformed') AS malformed_records,
    count(*) FILTER (kind = 'good') AS good_records
FROM ${landing_lines}
GROUP BY file_path, accepted, header
