-- Raw trips typed, with the raw row beside them.
SELECT
    ${read_integer(r.bikeid, BIGINT)} AS bike_id,
    ${read_time(r.starttime)} AS start_time,
    ${read_time(r.stoptime)} AS stop_time,
    ${read_integer(r.tripduration, INTEGER)} AS trip_duration_seconds,
    ${read_station(r.start_station_id)} AS start_station_id,
    ${read_text(r.start_station_name, 255)} AS start_station_name,
    ${read_coordinate(r.start_station_latitude)} AS start_station_latitude,
    ${read_coordinate(r.start_station_longitude)} AS start_station_longitude,
    ${read_station(r.end_station_id)} AS end_station_id,
    ${read_text(r.end_station_name, 255)} AS end_station_name,
    ${read_coordinate(r.end_station_latitude)} AS end_station_latitude,
    ${read_coordinate(r.end_station_longitude)} AS end_station_longitude,
    nullif(rtrim(left(r.usertype, 50), ' '), '') AS user_type,
    ${read_integer(r.birth_year, INTEGER)} AS birth_year,
    ${read_integer(r.gender, INTEGER)} AS gender_code,
    r AS raw
FROM (SELECT *, ${trip_order} AS content FROM $1) r
