WITH fact AS ${load_fact_trips}, members AS ${load_dim_weather}
SELECT * FROM ${star(fact, members)}
