SELECT year, quarter, month, month_name, sum(trip_count)::BIGINT AS total_trips,
    row_number() OVER (ORDER BY year NULLS FIRST, month)::INTEGER AS sort_order
FROM ${star_join}
GROUP BY year, quarter, month, month_name
