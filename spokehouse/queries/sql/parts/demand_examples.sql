-- The days that the demand forecast returns, without its prediction.
WITH trips AS ${all_trips},
days AS (
    SELECT DISTINCT city_lat_bucket AS lat_bucket, city_lon_bucket AS lon_bucket,
        date_readable AS demand_date
    FROM ${load_dim_weather} SEMI JOIN trips
        ON start_lat_bucket = city_lat_bucket AND start_lon_bucket = city_lon_bucket
        AND start_date < DATE '2019-03-18'
)
SELECT lat_bucket, lon_bucket, demand_date, count(bike_id) AS actual_trips,
    avg(if(demand_date < DATE '2019-03-18', count(bike_id), NULL))
        OVER (PARTITION BY lat_bucket, lon_bucket) AS baseline_trips
FROM days LEFT JOIN trips
    ON start_lat_bucket = lat_bucket AND start_lon_bucket = lon_bucket AND start_date = demand_date
GROUP BY lat_bucket, lon_bucket, demand_date
QUALIFY demand_date >= DATE '2019-03-18' AND baseline_trips IS NOT NULL
