-- One raw trip per text key: the greatest file, then the greatest row.
SELECT * FROM $1
WHERE starttime IS NOT NULL AND bikeid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY starttime, bikeid ORDER BY meta_filename DESC, ${trip_order} DESC) = 1
