-- Without execution_id, which differs from run to run.
WITH pending AS (SELECT file_path, file_name FROM ${pending_trip_files} WHERE status = 'pending'),
records AS (
    SELECT file_name, kind, fields[list_position(header, 'starttime')] AS starttime,
        fields[list_position(header, 'bikeid')] AS bikeid,
        kind = 'good' AND starttime != '' AND bikeid != '' AS usable
    FROM ${landing_lines} SEMI JOIN pending USING (file_path)
),
sent AS (SELECT DISTINCT file_name, starttime, bikeid FROM records WHERE usable),
keys AS (
    SELECT file_name,
        EXISTS (FROM bronze_trips b WHERE b.starttime = s.starttime AND b.bikeid = s.bikeid)
        OR EXISTS (
            FROM sent e
            WHERE e.starttime = s.starttime AND e.bikeid = s.bikeid AND e.file_name < s.file_name)
            AS known
    FROM sent s
)
SELECT file_name, 'INGESTION_TRIPS' AS step_name, 'LOADED' AS step_status,
    file_name || ' loaded.' AS additional_context,
    count(*) FILTER (kind IN ('good', 'malformed')) AS records,
    count(*) FILTER (kind IN ('good', 'malformed') AND NOT usable) AS rejected_records,
    count(*) FILTER (usable) - (SELECT count(*) FROM keys k WHERE k.file_name = r.file_name)
        AS repeated_records,
    (SELECT count(*) FROM keys k WHERE k.file_name = r.file_name AND known) AS updated_keys,
    (SELECT count(*) FROM keys k WHERE k.file_name = r.file_name AND NOT known) AS inserted_keys
FROM records r
GROUP BY file_name
