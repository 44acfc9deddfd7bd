SELECT *, false AS created FROM meta_control_watermark
UNION ALL
SELECT 'BIKE_' || bike_id, min(start_time)::DATE - 1, NULL, 'DAY', TIMESTAMP '2019-06-01', true
FROM ${cast_trips} ANTI JOIN meta_control_watermark ON entity_name = 'BIKE_' || bike_id
WHERE bike_id IS NOT NULL AND start_time IS NOT NULL
GROUP BY bike_id
