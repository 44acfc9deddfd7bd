SELECT * EXCLUDE (t) FROM (SELECT *, ${read_time(starttime)} AS t FROM bronze_trips)
WHERE ${window_side(t)} = 'inside'
