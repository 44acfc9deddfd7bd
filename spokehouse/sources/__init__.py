"""Readers and writers for landing CSV files, Parquet tables and replays of archived deliveries."""
