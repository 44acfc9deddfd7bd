-- The staged readings of a history in the shape of the dimension, with two more columns.
SELECT concat(city_id, '_', strftime(time_readable, '%Y%m%d%H%M%S')) AS scd_dim_weather_id,
    time_readable::DATE AS date_readable, time_readable, country, city_name, weather_main,
    upper(weather_description[1]) || weather_description[2:] AS weather_detail,
    temperature - 273.15 AS temperature_celsius, humidity, wind_speed,
    city_latitude, round(city_latitude)::INTEGER AS city_lat_bucket,
    city_longitude, round(city_longitude)::INTEGER AS city_lon_bucket,
    city_location, temperature AS temperature_kelvin, pressure, wind_deg, city_id, city_findname,
    time_readable AS scd_valid_from, NULL::TIMESTAMP AS scd_valid_to, 'Y' AS scd_current_flag,
    city_location AS city_location_wkt, metadata_file_last_modified AS updated_at
FROM ${staged_weather($1, 0)}
