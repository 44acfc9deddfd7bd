WITH latest_history AS ${refreshed_trips},
latest_trips AS ${staged_trips(latest_history)},
latest_readings AS ${refreshed_dimension},
both_facts AS (
    SELECT *, true AS is_stored FROM ${refresh_mart}
    UNION ALL
    SELECT *, false FROM ${trip_fact(latest_trips, latest_readings)}
),
compared AS (
    SELECT dim_date_id_trip,
        sum(if(is_stored, trip_count, 0)) AS stored, sum(if(is_stored, 0, trip_count)) AS expected,
        stored != expected OR min(max_start_time) < max(max_start_time)
            OR count(trip_distance_sum_km) = 1
            OR min(trip_distance_sum_km) < (1 - 1e-9) * max(trip_distance_sum_km) AS differs
    FROM both_facts
    GROUP BY dim_date_id_trip, scd_dim_weather_id, trip_duration_min_range, period_of_day,
        trip_distance_range, user_type, age_range, gender
)
SELECT dim_date_id_trip, sum(stored)::BIGINT AS stored_trips, sum(expected)::BIGINT AS expected_trips,
    count(*) FILTER (differs) AS differing_groups
FROM compared
GROUP BY dim_date_id_trip
HAVING differing_groups > 0
