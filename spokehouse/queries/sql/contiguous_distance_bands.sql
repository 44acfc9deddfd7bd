SELECT trip_distance_range,
    CASE WHEN trip_distance_meters IS NULL THEN 'Unknown'
         WHEN trip_distance_meters = 0 THEN '0-1 Km'
         WHEN trip_distance_meters > 5000 THEN '5+'
         ELSE ${kilometre_label} END AS contiguous_range,
    count(*) AS trips, sum(trip_distance_meters) / 1000 AS distance_km
FROM ${all_trips}
GROUP BY ALL
