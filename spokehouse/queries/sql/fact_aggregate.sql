SELECT * FROM ${load_fact_trips}
