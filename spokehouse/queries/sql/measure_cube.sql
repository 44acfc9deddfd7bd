SELECT concat_ws(',',
        if(grouping(weather_main) = 0, 'weather_main', NULL),
        if(grouping(user_type) = 0, 'user_type', NULL),
        if(grouping(age_range) = 0, 'age_range', NULL),
        if(grouping(gender) = 0, 'gender', NULL)) AS grouped_by,
    weather_main, user_type, age_range, gender,
    sum(trip_count)::BIGINT AS total_trips, sum(trip_distance_sum_km) AS total_distance_km,
    ${moon_round_trips} AS moon_round_trips
FROM ${star_join}
GROUP BY CUBE (weather_main, user_type, age_range, gender)
