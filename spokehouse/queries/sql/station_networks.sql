WITH RECURSIVE routes AS (SELECT DISTINCT start_station_id AS a, end_station_id AS b FROM ${stg_trips}),
links AS (SELECT * FROM (SELECT a, b FROM routes UNION SELECT b, a FROM routes)),
reached(station_id, origin) AS (
    SELECT a, a FROM links WHERE a IS NOT NULL
    UNION
    SELECT b, origin FROM reached JOIN links ON a = station_id WHERE b > origin
)
SELECT station_id, min(origin) AS network_id,
    count(*) OVER (PARTITION BY min(origin)) AS network_stations
FROM reached
GROUP BY station_id
