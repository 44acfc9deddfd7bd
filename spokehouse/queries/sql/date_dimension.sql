WITH bounds AS (
    SELECT least(min(d), DATE '2018-01-01') AS first_day,
        greatest(max(d), DATE '2020-01-31') AS last_day
    FROM (SELECT ${read_time(starttime)}::DATE AS d FROM trips_snapshot)
)
SELECT * FROM ${calendar(bounds)}
