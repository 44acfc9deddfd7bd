SELECT * FROM ${weather_dimension(weather_snapshot)}
