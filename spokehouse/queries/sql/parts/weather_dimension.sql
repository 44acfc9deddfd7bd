SELECT * EXCLUDE (city_location_wkt, updated_at) FROM ${enriched_readings($1)}
WHERE time_readable > TIMESTAMP '1900-01-01'
