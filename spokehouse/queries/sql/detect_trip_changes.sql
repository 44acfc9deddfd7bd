SELECT * FROM ${compared_keys(
    dedup_bronze_trips, trips_snapshot, starttime|bikeid, trip_order, bronze_columns)}
