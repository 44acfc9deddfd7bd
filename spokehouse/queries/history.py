"""Queries that maintain, preview and inspect the SCD Type 2 history tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spokehouse.jobs import snapshot, windows
from spokehouse.jobs.corrections import mend_history
from spokehouse.jobs.deploy import (
    FIRST_WINDOW_START,
    WINDOW_DAYS,
    seed_snapshot_control,
)
from spokehouse.jobs.ingest import reload_trips
from spokehouse.operators.history import ExtractWindow, as_of
from spokehouse.operators.history_checks import find_invalid_keys, count_column_changes
from spokehouse.operators.joins import lookup_join
from spokehouse.plans import lineage
from spokehouse.plans.feeds import TRIPS, WEATHER
from spokehouse.queries.export import BRONZE_AND_HISTORIES, Export, new_run

OVERLAPPING_WINDOW = ExtractWindow.of(
    "starttime", "2019-03-25T12:00:00.250Z", WINDOW_DAYS[TRIPS]
)
AS_OF_MOMENT = datetime(2019, 2, 19)


def _snapshot_trips(
    export: Export, table_names: list[str], window_start=None, **options
) -> DataFrame:
    warehouse = export.warehouse(*table_names)
    window_args = (TRIPS.time_column, window_start, WINDOW_DAYS[TRIPS])
    snapshot.snapshot_table(
        warehouse, new_run(), TRIPS.name, TRIPS.keys, *window_args, **options
    )
    return warehouse.history(TRIPS).read()


def _snapshot_with_header_schema(export: Export, landing_dir: str) -> DataFrame:
    warehouse = export.warehouse("trips_snapshot")
    run = new_run()
    reload_trips(warehouse, landing_dir, run, follow_headers=True)
    snapshot.snapshot_feed(warehouse, run, TRIPS)
    return warehouse.history(TRIPS).read()


def snapshot_trips_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the trip history from the first 30-day window of bronze."""
    return _snapshot_trips(
        Export(spark, data_dir), ["bronze_trips"], FIRST_WINDOW_START
    )


def snapshot_trips_windowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new and changed trips from one 30-day window and return the trip history."""
    table_names = ["bronze_trips", "trips_snapshot"]
    return _snapshot_trips(
        Export(spark, data_dir), table_names, OVERLAPPING_WINDOW.start
    )


def snapshot_trips_drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full snapshot, removing current rows missing from bronze; return the trip history."""
    table_names = ["bronze_trips", "trips_snapshot"]
    return _snapshot_trips(Export(spark, data_dir), table_names, drop_missing=True)


def snapshot_weather_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all bronze readings and return the weather history published to silver."""
    export = Export(spark, data_dir)
    warehouse = export.warehouse("weather_feed")
    export.lend("weather_snapshot", warehouse.history(WEATHER, "bronze"))
    snapshot.merge_and_publish(warehouse, new_run(), WEATHER)
    return warehouse.history(WEATHER).read()


def snapshot_by_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot every table in the control table; return each one's counts and next window start."""
    warehouse = Export(spark, data_dir).warehouse(
        "meta_control_snapshot", *BRONZE_AND_HISTORIES
    )
    return windows.build_snapshot_report(
        warehouse, windows.snapshot_configured_tables(warehouse, new_run())
    )


def snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty trip history one window at a time; return one row per window."""
    export = Export(spark, data_dir)
    warehouse = export.warehouse()
    # Write a partitioned copy so that each window scans only its own date partitions.
    warehouse.bronze(TRIPS).overwrite(export.table("bronze_trips"))
    seed_snapshot_control(warehouse)
    return windows.build_backfill_report(
        warehouse, windows.backfill(warehouse, new_run(), TRIPS.name)
    )


def snapshot_schema_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload bronze using the schema in the file headers and return the updated trip history.

    An added column is null in older versions. A dropped column is retained as null in newer
    versions and does not by itself mark a trip as changed.
    """
    export = Export(spark, data_dir)
    return _snapshot_with_header_schema(export, export.trip_files())


def snapshot_reexported_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load past deliveries re-exported with a new schema and return the trip history.

    A trip gets a new version if it was corrected or has a value in an added column. Dropped columns
    do not create new versions, and trips absent from the new export are unchanged.
    """
    export = Export(spark, data_dir)
    return _snapshot_with_header_schema(
        export, export.trip_files("trip_reexport_lines")
    )


def detect_trip_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each trip key as new, changed, unchanged or missing, and list the changed columns."""
    tables = map(Export(spark, data_dir).table, ("bronze_trips", "trips_snapshot"))
    return lineage.preview_snapshot(TRIPS, *tables)


def change_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes inside, before and after a snapshot window, and those with unparseable times."""
    tables = map(Export(spark, data_dir).table, ("bronze_trips", "trips_snapshot"))
    return lineage.compute_window_metrics(TRIPS, *tables, OVERLAPPING_WINDOW)


def snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a point-in-time view of the trip history."""
    return as_of(
        Export(spark, data_dir).table("trips_snapshot"), TRIPS.keys, AS_OF_MOMENT
    )


def snapshot_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip keys with invalid version histories and the integrity checks they fail."""
    return find_invalid_keys(
        Export(spark, data_dir).table("trips_snapshot"), TRIPS.keys
    )


def repair_trip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix duplicates, gaps and overlaps; return the trip history with ``repaired`` rows flagged."""
    warehouse = Export(spark, data_dir).warehouse("trips_snapshot")
    repaired = mend_history(warehouse, new_run()).repaired
    repair_flags = repaired.selectExpr("*", "true AS repaired")
    flagged_history = lookup_join(
        warehouse.history(TRIPS).read(), repair_flags, repaired.columns
    )
    return flagged_history.fillna({"repaired": False})


def version_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each trip column is populated, set to null or updated in the next version."""
    return count_column_changes(
        Export(spark, data_dir).table("trips_snapshot"), TRIPS.keys
    )


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily trips in bronze, history and staging, and trips present in only one layer."""
    tables = map(Export(spark, data_dir).table, ("bronze_trips", "trips_snapshot"))
    return lineage.layer_reconciliation(*tables)
