SELECT bike_id, start_time, trip_duration_min_range, age_range, trip_distance_range FROM ${all_trips}
