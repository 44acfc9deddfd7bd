WITH marks AS (
    SELECT *, upper(trim(increment_unit, ' ')) AS unit
    FROM (SELECT DISTINCT 'BIKE_' || bike_id AS entity_name FROM ${cast_trips} WHERE bike_id IS NOT NULL)
    LEFT JOIN meta_control_watermark USING (entity_name)
)
SELECT entity_name,
    CASE WHEN unit IS NULL THEN 'not_found'
         WHEN unit = 'DAY' AND last_extracted_date IS NOT NULL THEN 'advanced'
         WHEN unit IN ('HOUR', 'SECOND') AND last_extracted_timestamp IS NOT NULL THEN 'advanced'
         ELSE 'mismatch' END AS status,
    if(unit = 'DAY', last_extracted_date + 1, last_extracted_date) AS last_extracted_date,
    CASE unit WHEN 'HOUR' THEN last_extracted_timestamp + INTERVAL 1 HOUR
              WHEN 'SECOND' THEN last_extracted_timestamp + INTERVAL 1 SECOND
              ELSE last_extracted_timestamp END AS last_extracted_timestamp
FROM marks
