WITH staged AS (FROM ${stg_trips} WHERE start_time > TIMESTAMP '1900-01-01'),
trips AS ${derived_trips(staged)},
readings AS ${load_dim_weather},
sided AS (
    SELECT *,
        start_date BETWEEN DATE '2018-01-01' AND DATE '2019-02-28' AS was_inside,
        start_date BETWEEN DATE '2019-01-01' AND DATE '2020-12-31' AS is_inside
    FROM ${matched_trips(trips, readings)}
),
flagged AS (
    SELECT * REPLACE (IF(is_inside, strftime(start_date, '%Y%m%d'), NULL) AS dim_date_id_trip),
        IF(is_inside, NOT was_inside, bool_or(is_inside != was_inside) OVER ()) AS moved
    FROM sided
)
SELECT dim_date_id_trip, scd_dim_weather_id, trip_duration_min_range, period_of_day,
    trip_distance_range, user_type, age_range, gender,
    count(*) AS trip_count,
    max(start_time) AS max_start_time,
    sum(trip_distance_meters) / 1000 AS trip_distance_sum_km,
    bool_or(moved) AS rebuilt
FROM flagged
GROUP BY ALL
