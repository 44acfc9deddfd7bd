SELECT * FROM ${latest_trips(bronze_trips)}
