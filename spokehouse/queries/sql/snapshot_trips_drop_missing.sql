WITH bronze AS ${dedup_bronze_trips}
SELECT * FROM ${updated_trips(bronze)} h
WHERE NOT scd_is_current
    OR EXISTS (FROM bronze b WHERE b.starttime = h.starttime AND b.bikeid = h.bikeid)
