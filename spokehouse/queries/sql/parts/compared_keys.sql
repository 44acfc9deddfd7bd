-- Keys by kind of change. The arguments are the source query, the history, a pattern for the key
-- columns, the part that spells out a whole row and the part that names its columns.
WITH both_sides AS (
    SELECT COLUMNS('^$3$'), ${$4} AS content, true AS is_source FROM ${$1}
    UNION ALL
    SELECT COLUMNS('^$3$'), ${$4}, false FROM $2 WHERE scd_is_current AND COLUMNS('^$3$') IS NOT NULL
),
grouped AS (
    SELECT COLUMNS('^$3$'),
        any_value(content) FILTER (is_source) AS sent, list(content) FILTER (NOT is_source) AS kept
    FROM both_sides
    GROUP BY ALL
),
compared AS (
    SELECT *, [${$5}[i] FOR i IN range(1, len(sent) + 1)
               IF list_bool_or([k[i] != sent[i] FOR k IN kept])] AS names
    FROM grouped
)
SELECT COLUMNS('^$3$'),
    CASE WHEN kept IS NULL THEN 'new' WHEN sent IS NULL THEN 'missing'
         WHEN len(names) > 0 THEN 'changed' ELSE 'unchanged' END AS change_type,
    if(change_type = 'changed', array_to_string(names, ','), NULL) AS changed_columns,
    coalesce(len(kept), 0) AS current_rows
FROM compared
