SELECT year, quarter, month, month_name,
    row_number() OVER (ORDER BY year, month)::INTEGER AS sort_order,
    sum(trip_count)::BIGINT AS total_trips, sum(trip_distance_sum_km) AS total_distance_km,
    ${moon_round_trips} AS moon_round_trips
FROM ${deploy_warehouse} LEFT JOIN ${load_fact_trips} ON dim_date_id = dim_date_id_trip
GROUP BY year, quarter, month, month_name
