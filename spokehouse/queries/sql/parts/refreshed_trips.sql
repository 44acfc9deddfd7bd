WITH selected AS ${configured_source(dedup_bronze_trips, TRIPS, starttime)}
FROM ${updated_trips(selected)}
