WITH trips AS ${all_trips}, readings AS ${load_dim_weather}
FROM ${matched_trips(trips, readings)}
