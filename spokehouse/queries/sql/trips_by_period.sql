SELECT period_of_day, total_trips, 100 * total_trips / sum(total_trips) OVER () AS percent_of_total,
    sort_order
FROM ${breakdown(period_of_day, total_trips DESC)}
