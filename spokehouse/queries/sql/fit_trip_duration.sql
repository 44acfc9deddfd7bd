WITH examples AS (
    SELECT user_type, trip_duration_seconds AS y, trip_distance_meters / 1000 AS km,
        temperature_celsius AS degrees
    FROM ${all_matches}
    WHERE trip_duration_seconds BETWEEN 1 AND 10800
        AND trip_distance_meters > 0 AND trip_distance_meters <= 50000
        AND temperature_celsius IS NOT NULL
),
fits AS (
    SELECT user_type, count(*) AS trips,
        (regr_slope(y, km) - regr_slope(y, degrees) * regr_slope(degrees, km))
            / (1 - regr_r2(km, degrees)) AS seconds_per_km,
        (regr_slope(y, degrees) - regr_slope(y, km) * regr_slope(km, degrees))
            / (1 - regr_r2(km, degrees)) AS seconds_per_degree,
        avg(y) - seconds_per_km * avg(km) - seconds_per_degree * avg(degrees) AS intercept
    FROM examples
    GROUP BY user_type
    HAVING trips >= 30 AND min(km) < max(km) AND min(degrees) < max(degrees)
        AND regr_r2(km, degrees) < 1 - 1e-12
)
SELECT f.user_type, trips, intercept, seconds_per_km, seconds_per_degree,
    sqrt(avg((y - intercept - seconds_per_km * km - seconds_per_degree * degrees) ** 2))
        AS rmse_seconds
FROM fits f JOIN examples e ON f.user_type IS NOT DISTINCT FROM e.user_type
GROUP BY ALL
