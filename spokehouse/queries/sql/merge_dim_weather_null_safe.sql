WITH stored AS ${load_dim_weather}, arrived AS ${bronze_dimension}
SELECT * FROM ${merged_dimension(stored, arrived, NULL, IS DISTINCT FROM)}
WHERE merge_action IS NOT NULL
