SELECT bike_id, start_time, lag(end_station_id) OVER in_order AS from_station_id,
    start_station_id AS to_station_id, lag(stop_time) OVER in_order AS previous_stop_time,
    epoch_ms(start_time) - epoch_ms(previous_stop_time) AS idle_ms
FROM ${stg_trips}
WINDOW in_order AS (PARTITION BY bike_id ORDER BY start_time)
QUALIFY from_station_id != to_station_id
