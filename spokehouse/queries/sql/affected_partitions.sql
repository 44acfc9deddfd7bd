SELECT * EXCLUDE (rebuilt) FROM ${load_fact_trips_incremental} WHERE rebuilt
