WITH in_window AS (
    FROM ${dedup_bronze_trips}
    WHERE ${read_time(starttime)}
        BETWEEN TIMESTAMP '2019-03-25 12:00:00.250' AND TIMESTAMP '2019-04-24 12:00:00'
)
SELECT * FROM ${updated_trips(in_window)}
