SELECT sum(trip_count)::BIGINT AS total_trips, sum(trip_distance_sum_km) AS total_distance_km,
    ${moon_round_trips} AS moon_round_trips
FROM ${load_fact_trips}
