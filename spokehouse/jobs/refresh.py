"""Orchestration jobs: the scheduled refresh and the initial build from landing files."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.jobs.deploy import deploy
from spokehouse.jobs.exports import ingest_weather
from spokehouse.jobs.gold import (
    DIM_WEATHER_WATERMARK,
    FACT_TRIPS_WATERMARK,
    load_data_mart,
)
from spokehouse.jobs.ingest import reload_trips
from spokehouse.jobs.runs import LOAD_DATA_MART, ORCHESTRATION, SNAPSHOT, Run
from spokehouse.jobs.snapshot import snapshot_feed
from spokehouse.jobs.warehouse import Gold, Warehouse
from spokehouse.jobs.windows import snapshot_configured_tables
from spokehouse.operators.watermarks import resolve_watermarks
from spokehouse.plans.calendar import Calendar
from spokehouse.plans.feeds import TRIPS, WEATHER
from spokehouse.session import run_concurrently


def refresh(warehouse: Warehouse, run: Run, *, strict: bool = False) -> None:
    """Update the history tables, then the gold layer, stopping at the first failed step.

    Calling this again with the same run resumes after the last step logged as finished.
    """
    finished_steps = warehouse.log.finished_steps(run)
    if ORCHESTRATION.name in finished_steps:
        return
    with warehouse.log.step(run, ORCHESTRATION):
        if SNAPSHOT.name not in finished_steps:
            snapshot_configured_tables(warehouse, run)
        if LOAD_DATA_MART.name not in finished_steps:
            load_data_mart(warehouse, run, strict=strict)


def get_refresh_status(warehouse: Warehouse) -> DataFrame:
    """Return the row count and resume point of each history table and incremental gold table."""
    control = warehouse.snapshot_control.read()
    window_starts = control.select("source_table_name", "extract_timestamp_from")
    watermarks = resolve_watermarks(warehouse.marks())
    tables = {
        "trips_snapshot": (warehouse.history(TRIPS), window_starts, TRIPS.name),
        "weather_snapshot": (warehouse.history(WEATHER), window_starts, WEATHER.name),
        "dim_weather": (warehouse.dim_weather, watermarks, DIM_WEATHER_WATERMARK),
        "fact_trips": (warehouse.fact_trips, watermarks, FACT_TRIPS_WATERMARK),
    }
    statuses = []
    for name, (table, resume_points, entity) in tables.items():
        resume_point = resume_points.toDF("entity", "position").filter(
            F.col("entity") == entity
        )
        table_stats = table.read().agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        statuses.append(
            table_stats.withColumn(
                "resume_from", resume_point.select("position").scalar()
            )
        )
    return reduce(DataFrame.unionByName, statuses)


def build_from_files(
    warehouse: Warehouse,
    trip_folder: str,
    weather_folder: str,
    run: Run,
    calendar: Calendar = Calendar(),
) -> Gold:
    """Populate an empty warehouse from its landing folders and publish the gold layer."""
    with warehouse.log.step(run, ORCHESTRATION):
        run_concurrently(
            warehouse.spark,
            lambda: deploy(warehouse, run, calendar),
            lambda: reload_trips(warehouse, trip_folder, run),
            lambda: ingest_weather(warehouse, weather_folder, run),
        )
        with warehouse.log.step(run, SNAPSHOT):
            snapshot_tasks = (
                partial(snapshot_feed, warehouse, run, feed)
                for feed in (TRIPS, WEATHER)
            )
            run_concurrently(warehouse.spark, *snapshot_tasks)
        load_data_mart(warehouse, run)
    return warehouse.gold()
