SELECT DISTINCT dim_date_id_trip FROM ${all_trips} WHERE start_time > ${mark_of('FACT_TRIPS')}
