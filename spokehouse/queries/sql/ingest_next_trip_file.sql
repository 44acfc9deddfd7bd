SELECT * FROM ${bronze_after_ingestion(= 1)}
