WITH trip_history AS ${refreshed_trips},
new_trips AS ${staged_trips(trip_history)},
new_readings AS ${refreshed_dimension},
rebuilt AS (
    FROM ${trip_fact(new_trips, new_readings)}
    QUALIFY max(max_start_time) OVER (PARTITION BY dim_date_id_trip) > ${mark_of('FACT_TRIPS')}
)
SELECT * FROM ${load_fact_trips} f
WHERE NOT EXISTS (FROM rebuilt r WHERE r.dim_date_id_trip IS NOT DISTINCT FROM f.dim_date_id_trip)
UNION ALL
SELECT * FROM rebuilt
