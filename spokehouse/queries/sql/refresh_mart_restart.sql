WITH windows AS (
    SELECT source_table_name, coalesce(next_from, extract_timestamp_from) AS resume_from
    FROM ${snapshot_by_config} JOIN meta_control_snapshot USING (source_table_name)
),
weather_history AS ${refreshed_weather}
SELECT 'trips_snapshot' AS table_name, count(*) AS row_count,
    (SELECT resume_from FROM windows WHERE source_table_name = 'TRIPS') AS resume_from
FROM ${refreshed_trips}
UNION ALL
SELECT 'weather_snapshot', count(*),
    (SELECT resume_from FROM windows WHERE source_table_name = 'WEATHER')
FROM weather_history
UNION ALL
SELECT 'dim_weather', count(*), coalesce(
    (SELECT max(${read_time(h.time_readable)}) FROM weather_history h),
    nullif(${mark_of('DIM_WEATHER')}, TIMESTAMP '1900-01-01'))
FROM ${refreshed_dimension}
UNION ALL
SELECT 'fact_trips', count(*),
    coalesce(max(max_start_time), nullif(${mark_of('FACT_TRIPS')}, TIMESTAMP '1900-01-01'))
FROM ${refresh_mart}
