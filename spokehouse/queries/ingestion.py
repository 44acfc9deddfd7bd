"""Queries that set up the warehouse and ingest landing files into bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokehouse.jobs import exports, ingest
from spokehouse.jobs.deploy import deploy
from spokehouse.jobs.snapshot import quarantine_keyless
from spokehouse.jobs.warehouse import Warehouse
from spokehouse.plans.feeds import TRIP_COLUMNS, TRIPS, WEATHER
from spokehouse.plans.lineage import summarize_file_contributions
from spokehouse.queries.export import Export, new_run
from spokehouse.session import run_concurrently
from spokehouse.sources.landing import LandingZone


def _prepare_ingestion_warehouse(export: Export) -> tuple[Warehouse, str]:
    """Return a warehouse with the exported bronze trips and log, and its landing directory."""
    table_names = ("bronze_trips", "meta_execution_log")
    return tuple(
        run_concurrently(
            export.spark, lambda: export.warehouse(*table_names), export.trip_files
        )
    )


def deploy_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the snapshot control rows and publish the calendar; return the gold calendar."""
    export = Export(spark, data_dir)
    warehouse = export.warehouse()
    warehouse.snapshot_control.overwrite(export.table("meta_control_snapshot"))
    deploy(warehouse, new_run())
    return warehouse.dim_date.read()


def ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the weather CSV exports into an empty bronze table, one row per reading time."""
    export = Export(spark, data_dir)
    warehouse = export.warehouse()
    exports.ingest_weather(warehouse, export.weather_files(), new_run())
    return warehouse.bronze(WEATHER).read()


def reload_trips_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild bronze trips from all landing files, without deduplicating."""
    export = Export(spark, data_dir)
    warehouse = export.warehouse()
    ingest.reload_trips(warehouse, export.trip_files(), new_run())
    return warehouse.bronze(TRIPS).read()


def pending_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List landing files as loaded, rejected or pending, with the load order of pending files."""
    return ingest.get_landing_status(
        *_prepare_ingestion_warehouse(Export(spark, data_dir))
    )


def ingest_next_trip_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert only the first pending file and return the bronze trips."""
    warehouse, landing_dir = _prepare_ingestion_warehouse(Export(spark, data_dir))
    ingest.ingest_trips(warehouse, landing_dir, new_run(), max_files=1)
    return warehouse.bronze(TRIPS).read()


def ingest_pending_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the first pending file, then the rest in a second run; return the bronze trips."""
    warehouse, landing_dir = _prepare_ingestion_warehouse(Export(spark, data_dir))
    ingest.ingest_trips(warehouse, landing_dir, new_run(), max_files=1)
    ingest.ingest_trips(warehouse, landing_dir, new_run())
    return warehouse.bronze(TRIPS).read()


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pending files and return the audit log entries with each file's record counts."""
    warehouse, landing_dir = _prepare_ingestion_warehouse(Export(spark, data_dir))
    run = new_run()
    ingest.ingest_trips(warehouse, landing_dir, run)
    return ingest.get_audit_entries(warehouse, run)


def validate_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landing file's missing and unknown columns and empty, malformed and valid lines."""
    return LandingZone(
        spark, Export(spark, data_dir).trip_files(), TRIPS.keys
    ).validate(TRIP_COLUMNS)


def rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each file's bronze rows and count its keys superseded by later files."""
    return summarize_file_contributions(Export(spark, data_dir).table("bronze_trips"))


def dedup_bronze_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bronze trips by key, keeping the latest file's row. Quarantine keyless rows."""
    warehouse = Export(spark, data_dir).warehouse("bronze_trips")
    quarantine_keyless(warehouse, new_run(), TRIPS)
    return TRIPS.latest(warehouse.bronze(TRIPS).read())
