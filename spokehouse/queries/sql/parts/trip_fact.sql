-- The fact rows for typed trips and a weather dimension.
WITH detailed AS ${derived_trips($1)}
SELECT dim_date_id_trip, scd_dim_weather_id, trip_duration_min_range, period_of_day,
    trip_distance_range, user_type, age_range, gender,
    count(*) AS trip_count, max(start_time) AS max_start_time,
    sum(trip_distance_meters) / 1000 AS trip_distance_sum_km
FROM ${matched_trips(detailed, $2)}
WHERE start_time > TIMESTAMP '1900-01-01'
GROUP BY ALL
