-- A target dimension after merging the source rows past a mark; the last argument compares values.
WITH incoming AS (SELECT * FROM $2 WHERE time_readable > ${mark_of($3)}),
paired AS (
    SELECT t AS t, s AS s,
        s.time_readable IS NOT NULL AND coalesce(
            (t.weather_main $4 s.weather_main) OR (t.weather_detail $4 s.weather_detail)
            OR (t.temperature_celsius $4 s.temperature_celsius) OR (t.humidity $4 s.humidity)
            OR (t.wind_speed $4 s.wind_speed)
            OR '$4' != '<>' AND ((t.temperature_kelvin $4 s.temperature_kelvin)
                OR (t.pressure $4 s.pressure) OR (t.wind_deg $4 s.wind_deg)),
            false) AS differs
    FROM $1 t LEFT JOIN incoming s
        ON t.time_readable = s.time_readable AND t.city_id IS NOT DISTINCT FROM s.city_id
)
SELECT t.*, NULL AS merge_action FROM paired WHERE NOT differs
UNION ALL
SELECT t.* REPLACE (
    s.weather_main AS weather_main, s.weather_detail AS weather_detail,
    s.temperature_celsius AS temperature_celsius, s.humidity AS humidity,
    s.wind_speed AS wind_speed, s.temperature_kelvin AS temperature_kelvin,
    s.pressure AS pressure, s.wind_deg AS wind_deg), 'updated'
FROM paired WHERE differs
UNION ALL
SELECT s.*, 'inserted' FROM incoming s ANTI JOIN $1 t
    ON t.time_readable = s.time_readable AND t.city_id IS NOT DISTINCT FROM s.city_id
