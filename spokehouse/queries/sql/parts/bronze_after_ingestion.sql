-- Bronze trips after loading the pending files whose load order passes a test.
WITH arrivals AS (
    SELECT * FROM ${reload_trips_full}
    WHERE meta_filename IN (SELECT file_name FROM ${pending_trip_files} WHERE load_order $1)
),
batch AS ${latest_trips(arrivals)}
SELECT * FROM bronze_trips ANTI JOIN batch USING (starttime, bikeid)
UNION ALL
SELECT * FROM batch
