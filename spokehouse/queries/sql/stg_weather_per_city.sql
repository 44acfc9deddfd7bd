SELECT c.*, c.city_id IS DISTINCT FROM w.city_id AS lost_by_time_key
FROM ${staged_weather(weather_snapshot, city_id)} c JOIN ${stg_weather} w USING (time_readable)
