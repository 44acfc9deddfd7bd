-- Raw readings typed, with the raw row beside them.
SELECT
    ${read_time(r.time_readable)} AS time_readable,
    ${read_text(r.city_name, 255)} AS city_name,
    ${read_text(r.country, 50)} AS country,
    ${read_integer(r.city_id, BIGINT)} AS city_id,
    ${read_text(r.city_findname, 255)} AS city_findname,
    ${read_coordinate(r.city_latitude)} AS city_latitude,
    ${read_coordinate(r.city_longitude)} AS city_longitude,
    concat('POINT(', ${read_coordinate(r.city_longitude)}, ' ',
        ${read_coordinate(r.city_latitude)}, ')') AS city_location,
    ${read_text(r.weather_description, 255)} AS weather_description,
    ${read_text(r.weather_main, 100)} AS weather_main,
    ${read_number(r.temperature)} AS temperature,
    ${read_integer(r.humidity, INTEGER)} AS humidity,
    ${read_number(r.pressure)} AS pressure,
    ${read_number(r.wind_speed)} AS wind_speed,
    ${read_number(r.wind_deg)} AS wind_deg,
    ${read_text(r.metadata_filename, 500)} AS metadata_filename,
    ${read_integer(r.metadata_file_row_number, INTEGER)} AS metadata_file_row_number,
    ${read_time(r.metadata_file_last_modified)} AS metadata_file_last_modified,
    r AS raw
FROM (SELECT *, ${weather_order} AS content FROM $1) r
