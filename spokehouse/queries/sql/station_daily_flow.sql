WITH trips AS ${stg_trips},
days AS (
    SELECT station_id, flow_date, count(*) FILTER (leaves) AS departures,
        count(*) FILTER (NOT leaves) AS arrivals, arrivals - departures AS net_gain
    FROM (
        SELECT start_station_id AS station_id, start_time::DATE AS flow_date, true AS leaves FROM trips
        UNION ALL
        SELECT end_station_id, stop_time::DATE, false FROM trips
    )
    WHERE station_id IS NOT NULL AND flow_date IS NOT NULL
    GROUP BY station_id, flow_date
)
SELECT *, (sum(net_gain) OVER (PARTITION BY station_id ORDER BY flow_date))::BIGINT AS running_gain
FROM days
