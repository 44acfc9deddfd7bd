SELECT 'bronze_trips' AS table_name, max(${read_time(starttime)}) AS high_watermark FROM bronze_trips
UNION ALL SELECT 'trips_snapshot', max(${read_time(starttime)}) FROM trips_snapshot
UNION ALL SELECT 'weather_feed', max(${read_time(time_readable)}) FROM weather_feed
UNION ALL SELECT 'weather_snapshot', max(${read_time(time_readable)}) FROM weather_snapshot
