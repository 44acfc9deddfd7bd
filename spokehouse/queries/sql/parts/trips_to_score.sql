-- The trips that get a customer probability.
SELECT bike_id, start_time, user_type FROM ${stg_trips}
WHERE start_time >= TIMESTAMP '2019-03-18' OR coalesce(user_type, '') NOT IN ('Customer', 'Subscriber')
