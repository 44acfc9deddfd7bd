CASE ceil(trip_distance_meters / 1000)
    WHEN 1 THEN '0-1 Km' WHEN 2 THEN '1-2 Km' WHEN 3 THEN '2-3 Km'
    WHEN 4 THEN '3-4 Km' WHEN 5 THEN '4-5 Km' END
