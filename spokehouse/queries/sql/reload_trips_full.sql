SELECT v[1] AS tripduration, v[2] AS starttime, v[3] AS stoptime, v[4] AS start_station_id,
    v[5] AS start_station_name, v[6] AS start_station_latitude, v[7] AS start_station_longitude,
    v[8] AS end_station_id, v[9] AS end_station_name, v[10] AS end_station_latitude,
    v[11] AS end_station_longitude, v[12] AS bikeid, v[13] AS usertype, v[14] AS birth_year,
    v[15] AS gender, file_name AS meta_filename
FROM (
    SELECT file_name, [nullif(fields[list_position(header, c)], '') FOR c IN ${trip_columns}] AS v
    FROM ${landing_lines}
    WHERE accepted AND kind = 'good'
)
