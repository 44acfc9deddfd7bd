-- The dimension rows for the bronze weather table.
WITH as_history AS (SELECT *, '' AS scd_key, true AS scd_is_current FROM ${ingest_weather})
FROM ${weather_dimension(as_history)}
