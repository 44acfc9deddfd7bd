SELECT * EXCLUDE (raw), raw.meta_filename AS meta_filename FROM ${typed_trips(bronze_trips)}
