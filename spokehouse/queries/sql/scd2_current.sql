SELECT * FROM trips_snapshot WHERE scd_is_current
