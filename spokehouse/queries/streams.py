"""Queries that run the streaming jobs by replaying an export.

Input arrives in a few deliveries. The stream stops after each one and resumes from its checkpoint
for the next. Each query returns the job's output after the final delivery.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from spokehouse.jobs.warehouse import Warehouse
from spokehouse.plans.feeds import TRIPS
from spokehouse.queries.export import Export
from spokehouse.session import run_concurrently, new_scratch_path
from spokehouse.sources.replay import (
    FileReplay,
    TableReplay,
    assign_deliveries_by_file,
    assign_deliveries_out_of_order,
)
from spokehouse.streaming import activity, alerts, layers
from spokehouse.streaming.sinks import process_available_input

NUM_DELIVERIES = 3

_FILE_COLUMNS = {"bronze_trips": "meta_filename", "weather_feed": "metadata_filename"}


def _create_replay(export: Export, table: str) -> TableReplay:
    """Create a table replay, split by source file if the table records it, otherwise out of order."""
    df = export.table(table)
    if table in _FILE_COLUMNS:
        delivery = assign_deliveries_by_file(df, _FILE_COLUMNS[table], NUM_DELIVERIES)
    else:
        delivery = assign_deliveries_out_of_order(df, NUM_DELIVERIES)
    return TableReplay(df, delivery, new_scratch_path(export.spark))


def feed(
    job: Callable[..., DataStreamWriter], warehouse: Warehouse, *replays: TableReplay
) -> Warehouse:
    """Run a streaming job over replays, stopping and restarting it between deliveries."""
    writer = job(warehouse, *(replay.stream() for replay in replays))
    for _ in zip_longest(*(replay.deliver() for replay in replays)):
        process_available_input(writer)
    return warehouse


def stream_ingest_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bronze trips from files as they arrive in the landing directory."""
    export = Export(spark, data_dir)
    warehouse = export.warehouse()
    file_replay = FileReplay(export.table("trip_file_lines"), new_scratch_path(spark))
    for _ in file_replay.deliver(NUM_DELIVERIES):
        process_available_input(
            layers.upsert_bronze_trip_stream(warehouse, file_replay.root)
        )
    return warehouse.bronze(TRIPS).read()


def stream_trip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trip history, with one numbered version per trip and source file."""
    export = Export(spark, data_dir)
    warehouse = feed(
        layers.keep_trip_versions,
        export.warehouse(),
        _create_replay(export, "bronze_trips"),
    )
    return layers.trip_versions(warehouse).read()


def stream_dim_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the weather dimension from new and corrected readings."""
    export = Export(spark, data_dir)
    warehouse = feed(
        layers.keep_dim_weather,
        export.warehouse(),
        _create_replay(export, "weather_feed"),
    )
    return warehouse.dim_weather.read()


def stream_fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the trip fact table from new, late-arriving and corrected trips."""
    export = Export(spark, data_dir)
    warehouse = export.warehouse()
    trip_replay, _ = run_concurrently(
        spark,
        lambda: _create_replay(export, "bronze_trips"),
        lambda: export.store_dimensions(warehouse),
    )
    return feed(layers.keep_fact_trips, warehouse, trip_replay).gold().fact_trips


def stream_trip_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match trips to readings nearby in location and time using a stream-stream join."""
    export = Export(spark, data_dir)
    replays = run_concurrently(
        spark,
        lambda: _create_replay(export, "bronze_trips"),
        lambda: _create_replay(export, "weather_feed"),
    )
    warehouse = feed(activity.pair_trips_with_weather, export.warehouse(), *replays)
    return activity.trip_weather_pairs(warehouse).read()


def stream_hourly_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures per station and hour, deduplicating redelivered trips."""
    export = Export(spark, data_dir)
    warehouse = feed(
        activity.count_departures,
        export.warehouse(),
        _create_replay(export, "bronze_trips"),
    )
    return activity.hourly_departures(warehouse).read()


def stream_bike_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each bike's watermark (latest start time) and its count of late-arriving rows."""
    export = Export(spark, data_dir)
    warehouse = feed(
        activity.track_bike_marks,
        export.warehouse(),
        _create_replay(export, "bronze_trips"),
    )
    return activity.bike_marks(warehouse).read()


def stream_overdue_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find step start events with no matching end event within twelve hours."""
    export = Export(spark, data_dir)
    warehouse = feed(
        alerts.watch_steps,
        export.warehouse(),
        _create_replay(export, "meta_execution_log"),
    )
    return alerts.get_overdue_steps(warehouse)
