SELECT DISTINCT bike_id, start_time, city_id, time_readable,
    epoch_ms(time_readable) - epoch_ms(start_time) AS offset_ms
FROM ${cast_trips} JOIN ${typed_weather(weather_feed)}
    ON round(start_station_latitude) = round(city_latitude)
    AND round(start_station_longitude) = round(city_longitude)
    AND start_time::DATE = time_readable::DATE
WHERE bike_id IS NOT NULL AND city_id IS NOT NULL AND abs(offset_ms) <= 31 * 60000
