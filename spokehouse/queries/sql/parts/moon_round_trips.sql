trunc(sum(trip_distance_sum_km) / 768800)::BIGINT
