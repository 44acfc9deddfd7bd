WITH latest AS (
    SELECT 'BIKE_' || bike_id AS entity_name, max(start_time) AS last_start
    FROM ${typed_trips(trips_snapshot)}
    WHERE bike_id IS NOT NULL AND start_time IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM meta_control_watermark ANTI JOIN latest USING (entity_name)
UNION ALL
SELECT entity_name, NULL, last_start, 'SECOND', TIMESTAMP '2019-06-01' FROM latest
