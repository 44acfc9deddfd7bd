WITH bounds AS (SELECT DATE '2018-01-01' AS first_day, DATE '2020-01-31' AS last_day)
SELECT * FROM ${calendar(bounds)}
