SELECT user_type, gender,
    sum(trip_count)::BIGINT AS total_trips, sum(trip_distance_sum_km) AS total_distance_km,
    ${moon_round_trips} AS moon_round_trips
FROM ${star_join}
WHERE year = 2019 AND quarter = 1 AND weather_main IN ('Rain', 'Drizzle', 'Snow')
GROUP BY user_type, gender
