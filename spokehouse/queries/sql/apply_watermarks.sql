SELECT * FROM (
    SELECT bike_id, start_time, meta_filename, ${mark_of('BIKE_' || bike_id)} AS mark
    FROM ${cast_trips}
    WHERE bike_id IS NOT NULL
)
WHERE start_time > mark
