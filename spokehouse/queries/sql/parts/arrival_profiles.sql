-- The stations that are clustered, without their cluster.
SELECT end_station_id AS station_id, count(*) AS arrivals,
    avg((period_of_day = 'Morning')::INTEGER) AS morning_share,
    avg((period_of_day = 'Afternoon')::INTEGER) AS afternoon_share,
    avg((period_of_day = 'Evening')::INTEGER) AS evening_share,
    avg((period_of_day = 'Night')::INTEGER) AS night_share
FROM ${all_trips}
WHERE end_station_id IS NOT NULL
GROUP BY end_station_id
HAVING arrivals >= 20
