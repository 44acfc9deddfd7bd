SELECT *,
    max(max_start_time) OVER (PARTITION BY dim_date_id_trip) > ${mark_of('FACT_TRIPS')} AS rebuilt
FROM ${load_fact_trips}
