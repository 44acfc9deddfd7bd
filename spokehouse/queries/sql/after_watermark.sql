SELECT * FROM ${stg_trips} WHERE start_time > ${mark_of('FACT_TRIPS')}
