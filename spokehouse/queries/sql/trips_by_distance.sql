SELECT * FROM ${breakdown(trip_distance_range, trip_distance_range)}
