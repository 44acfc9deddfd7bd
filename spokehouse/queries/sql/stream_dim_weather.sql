WITH as_history AS (SELECT *, '' AS scd_key, true AS scd_is_current FROM weather_feed)
SELECT * FROM ${weather_dimension(as_history)}
