WITH stored AS ${load_dim_weather}, arrived AS ${bronze_dimension}
SELECT * EXCLUDE (merge_action) FROM ${merged_dimension(stored, arrived, NULL, <>)}
