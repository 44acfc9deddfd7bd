${updated_history(trips_snapshot, $1, starttime || '-' || bikeid, trip_order, 1559347200001)}
