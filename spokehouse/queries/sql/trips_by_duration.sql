SELECT * FROM ${breakdown(trip_duration_min_range, total_trips DESC)}
