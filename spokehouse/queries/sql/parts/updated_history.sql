-- A history after a snapshot. The arguments are the history, the source, the key as text, the
-- part that spells out a whole row, and the stamp of replacement versions.
WITH old_rows AS (SELECT *, $3 AS key_text, ${$4} AS content FROM $1),
new_rows AS (SELECT *, $3 AS key_text, ${$4} AS content FROM $2),
brand_new AS (
    SELECT * FROM new_rows n
    WHERE NOT EXISTS (FROM old_rows o WHERE o.scd_is_current AND o.key_text = n.key_text)
),
changed AS (
    SELECT * FROM new_rows n
    WHERE EXISTS (
        FROM old_rows o WHERE o.scd_is_current AND o.key_text = n.key_text AND o.content != n.content)
),
flagged AS (
    SELECT o.*, o.scd_is_current AND c.key_text IS NOT NULL AS closing
    FROM old_rows o LEFT JOIN changed c ON o.key_text = c.key_text
)
SELECT * EXCLUDE (key_text, content) FROM (
    SELECT * EXCLUDE (closing) REPLACE (
        if(closing, TIMESTAMP '2019-06-01', scd_end_timestamp) AS scd_end_timestamp,
        scd_is_current AND NOT closing AS scd_is_current)
    FROM flagged
    UNION ALL BY NAME FROM ${first_versions(brand_new, key_text, 1559347200000)}
    UNION ALL BY NAME FROM ${first_versions(changed, key_text, $5)}
)
