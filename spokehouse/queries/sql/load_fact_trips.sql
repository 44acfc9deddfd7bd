WITH trips AS ${stg_trips}, readings AS ${load_dim_weather}
SELECT * FROM ${trip_fact(trips, readings)}
