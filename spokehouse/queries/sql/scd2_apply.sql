WITH bronze AS ${dedup_bronze_trips}
SELECT * FROM ${updated_trips(bronze)}
