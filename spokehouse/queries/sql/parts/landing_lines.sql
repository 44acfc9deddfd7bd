-- Every line with its fields, its file's header and what kind of line it is.
WITH split AS (
    SELECT *,
        regexp_extract(file_path, '[^/]*$') AS file_name,
        CASE WHEN regexp_full_match(line_text || ',', '(?s)(("([^"\\]|\\.)*"[^,]*|[^",][^,]*|),)+')
             THEN [CASE WHEN f LIKE '"%' THEN regexp_replace(f[2:-2], '(?s)\\(.)', '\1', 'g') ELSE f END
                   FOR f IN regexp_extract_all(
                       line_text || ',', '(?s)("(?:[^"\\]|\\.)*"[^,]*|[^",][^,]*|),', 1)]
        END AS fields
    FROM trip_file_lines
),
headers AS (
    SELECT file_path, line_no AS header_no,
        coalesce([replace(f, ' ', '_') FOR f IN fields], []) AS header
    FROM split
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY line_no) = 1
)
SELECT file_path, file_name, fields, header,
    list_has_all(header, ['starttime', 'bikeid']) AS accepted,
    CASE WHEN line_no = header_no THEN 'header'
         WHEN line_text = '' THEN 'empty'
         WHEN len(fields) = len(header) THEN 'good'
         ELSE 'malformed'
    END AS kind
FROM split JOIN headers USING (file_path)
