WITH in_window AS (
    FROM ${dedup_bronze_trips}
    WHERE ${read_time(starttime)} BETWEEN TIMESTAMP '2019-01-01' AND TIMESTAMP '2019-01-31'
)
SELECT * FROM ${first_versions(in_window, starttime || '-' || bikeid, 1559347200000)}
