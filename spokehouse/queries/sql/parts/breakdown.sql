-- Trips per value of an attribute, numbered by the second argument and then by the label.
SELECT *, row_number() OVER (ORDER BY $2, $1 NULLS FIRST)::INTEGER AS sort_order
FROM (SELECT $1, sum(trip_count)::BIGINT AS total_trips FROM ${star_join} GROUP BY ALL)
