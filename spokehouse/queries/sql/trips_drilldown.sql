SELECT CASE grouping(year, quarter, month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total' END AS drill_level,
    year, quarter, month,
    sum(trip_count)::BIGINT AS total_trips, sum(trip_distance_sum_km) AS total_distance_km,
    ${moon_round_trips} AS moon_round_trips
FROM ${star_join}
GROUP BY ROLLUP (year, quarter, month)
