SELECT reader, release, dim_date_id_trip, count(*) AS total_trips,
    sum(trip_distance_meters) / 1000 AS total_distance_km
FROM ${all_trips}, (VALUES ('before', 1), ('during', 1), ('after', 2)) AS readers(reader, release)
WHERE start_time > TIMESTAMP '1900-01-01' AND (release = 2 OR start_time <= ${mark_of('FACT_TRIPS')})
GROUP BY ALL
