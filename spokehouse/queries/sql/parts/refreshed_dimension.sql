WITH readings_history AS ${refreshed_weather},
stored AS ${load_dim_weather},
staged_again AS ${weather_dimension(readings_history)}
FROM ${merged_dimension(stored, staged_again, 'DIM_WEATHER', <>)}
