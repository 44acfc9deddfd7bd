"""Queries for per-bike watermarks and pipeline step health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokehouse.jobs import bike_marks
from spokehouse.plans.monitoring import summarize_daily_health, summarize_step_outcomes
from spokehouse.queries.export import Export, new_run


def apply_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze trips that start after their bike's watermark."""
    tables = map(
        Export(spark, data_dir).table, ("bronze_trips", "meta_control_watermark")
    )
    trips = bike_marks.filter_trips_after_watermarks(*tables)
    return trips.select("bike_id", "start_time", "meta_filename", "mark")


def upsert_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set each bike's watermark to its latest trip start time and return the watermark table."""
    warehouse = Export(spark, data_dir).warehouse(
        "trips_snapshot", "meta_control_watermark"
    )
    bike_marks.sync_watermarks_from_history(warehouse, new_run())
    return warehouse.watermarks.read()


def init_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize missing bike watermarks and return the watermark table."""
    warehouse = Export(spark, data_dir).warehouse(
        "bronze_trips", "meta_control_watermark"
    )
    return bike_marks.add_missing_watermarks(warehouse, new_run())


def increment_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance each bronze bike's watermark by one unit; return the new value or failure reason."""
    warehouse = Export(spark, data_dir).warehouse(
        "bronze_trips", "meta_control_watermark"
    )
    watermarks = bike_marks.advance_watermarks(warehouse, new_run())
    return watermarks.select(
        "entity_name", "status", "last_extracted_date", "last_extracted_timestamp"
    )


def execution_step_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome, attempt count and duration of each step in each run."""
    return summarize_step_outcomes(Export(spark, data_dir).table("meta_execution_log"))


def daily_step_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failures, retries and run times by step and day."""
    return summarize_daily_health(execution_step_status(spark, data_dir))
