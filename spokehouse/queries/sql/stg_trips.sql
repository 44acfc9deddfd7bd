SELECT * FROM ${staged_trips(trips_snapshot)}
