-- Typed trips with every derived column, band and the date key.
WITH measured AS (
    SELECT *,
        start_time::DATE AS start_date,
        trunc(trip_duration_seconds / 60)::INTEGER AS trip_duration_min,
        cos(radians(start_station_latitude)) * cos(radians(end_station_latitude))
            * cos(radians(end_station_longitude) - radians(start_station_longitude))
            + sin(radians(start_station_latitude)) * sin(radians(end_station_latitude)) AS cosine,
        CASE WHEN start_station_latitude = end_station_latitude
                  AND start_station_longitude = end_station_longitude THEN 0
             ELSE 6371000 * acos(CASE WHEN cosine > 1 THEN 1 WHEN cosine < -1 THEN -1 ELSE cosine END)
        END AS trip_distance_meters,
        year(start_time) - birth_year AS age
    FROM $1
)
SELECT *,
    round(start_station_latitude)::INTEGER AS start_lat_bucket,
    round(start_station_longitude)::INTEGER AS start_lon_bucket,
    CASE WHEN start_date BETWEEN DATE '2018-01-01' AND DATE '2020-01-31'
         THEN strftime(start_date, '%Y%m%d') END AS dim_date_id_trip,
    CASE WHEN hour(start_time) < 6 OR hour(start_time) > 20 THEN 'Night'
         WHEN hour(start_time) < 12 THEN 'Morning'
         WHEN hour(start_time) < 18 THEN 'Afternoon'
         ELSE 'Evening' END AS period_of_day,
    CASE gender_code WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' ELSE 'Unknown' END AS gender,
    CASE WHEN trip_duration_min BETWEEN 0 AND 10 THEN '0-10 min'
         WHEN trip_duration_min BETWEEN 11 AND 20 THEN '11-20 min'
         WHEN trip_duration_min BETWEEN 21 AND 30 THEN '21-30 min'
         WHEN trip_duration_min BETWEEN 31 AND 40 THEN '31-40 min'
         WHEN trip_duration_min BETWEEN 41 AND 50 THEN '41-50 min'
         ELSE '50+' END AS trip_duration_min_range,
    CASE WHEN age IS NULL OR age < 0 THEN 'Unknown'
         WHEN age < 18 THEN '0-17'
         WHEN age < 25 THEN '18-24'
         WHEN age < 35 THEN '25-34'
         WHEN age < 45 THEN '35-44'
         WHEN age < 55 THEN '45-54'
         WHEN age < 65 THEN '55-64'
         ELSE '65+' END AS age_range,
    CASE WHEN trip_distance_meters <= 1000 THEN '0-1 Km'
         WHEN trip_distance_meters BETWEEN 1001 AND 2000 THEN '1-2 Km'
         WHEN trip_distance_meters BETWEEN 2001 AND 3000 THEN '2-3 Km'
         WHEN trip_distance_meters BETWEEN 3001 AND 4000 THEN '3-4 Km'
         WHEN trip_distance_meters BETWEEN 4001 AND 5000 THEN '4-5 Km'
         ELSE '5+' END AS trip_distance_range
FROM measured
