SELECT * EXCLUDE (t), ${window_side(t)} AS window_side
FROM (SELECT *, ${read_time(starttime)} AS t FROM trips_snapshot)
