WITH landed AS ${reload_trips_full}
SELECT * FROM ${latest_trips(landed)}
