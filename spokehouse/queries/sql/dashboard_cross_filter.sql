WITH bars AS (
    SELECT weather_main, trip_count,
        unnest(['age_range', 'trip_duration_min_range', 'period_of_day', 'trip_distance_range'])
            AS chart,
        unnest([age_range, trip_duration_min_range, period_of_day, trip_distance_range]) AS label
    FROM ${star_join}
)
SELECT s.weather_main, chart, label,
    sum(if(b.weather_main IS NOT DISTINCT FROM s.weather_main, trip_count, 0))::BIGINT
        AS selected_trips,
    sum(trip_count)::BIGINT AS all_trips
FROM (SELECT DISTINCT weather_main FROM bars) s, bars b
GROUP BY ALL
