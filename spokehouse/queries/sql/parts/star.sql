-- A fact with its calendar attributes and those of a weather dimension.
SELECT f.*, year, quarter, month, month_name,
    weather_main, weather_detail, temperature_celsius, city_name
FROM $1 f
LEFT JOIN ${deploy_warehouse} ON dim_date_id = dim_date_id_trip
LEFT JOIN (
    FROM $2 QUALIFY row_number() OVER (PARTITION BY scd_dim_weather_id ORDER BY time_readable) = 1
) USING (scd_dim_weather_id)
