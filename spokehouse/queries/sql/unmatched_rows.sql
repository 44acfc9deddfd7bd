SELECT bike_id, start_time, start_lat_bucket, start_lon_bucket
FROM ${all_matches}
WHERE match_kind != 'window'
