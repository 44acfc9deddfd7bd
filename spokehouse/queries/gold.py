"""Queries that load, refresh and repair the gold tables."""

from __future__ import annotations

from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.times import date_of_key, timestamp_ntz_literal
from spokehouse.jobs import deploy, gold
from spokehouse.jobs.corrections import retract_files
from spokehouse.jobs.refresh import build_from_files, refresh, get_refresh_status
from spokehouse.jobs.repair import rematch_weather, repair_trips, stale_dates
from spokehouse.jobs.runs import Run
from spokehouse.jobs.warehouse import Warehouse
from spokehouse.plans.calendar import Calendar
from spokehouse.queries.export import BRONZE_AND_HISTORIES, Export, new_run
from spokehouse.session import run_concurrently
from spokehouse.sources.days import DateSet

EXPIRED_CALENDAR = Calendar(date(2018, 1, 1), date(2019, 2, 28))
RENEWED_CALENDAR = Calendar(date(2019, 1, 1), date(2020, 12, 31))
BAD_DELIVERY_DATE = "20190225"


class SimulatedRefreshFailure(RuntimeError):
    """A failure injected to test refresh recovery."""


class FaultInjectingWarehouse(Warehouse):
    """A warehouse that fails after writing the fact table but before committing its watermark."""

    def store_mark(self, entity: str, watermark: datetime | None, run: Run) -> None:
        if entity == gold.FACT_TRIPS_WATERMARK:
            raise SimulatedRefreshFailure("The recovery drill stopped this run.")
        super().store_mark(entity, watermark, run)


def _create_warehouse_with_gold(export: Export, *table_names: str) -> Warehouse:
    warehouse = export.warehouse(*table_names)
    export.store_gold(warehouse)
    return warehouse


def _prepare_refresh_warehouse(export: Export) -> Warehouse:
    control_tables = ("meta_control_snapshot", "meta_control_watermark")
    return _create_warehouse_with_gold(export, *control_tables, *BRONZE_AND_HISTORIES)


def _prepare_warehouse_at_watermark(export: Export) -> Warehouse:
    warehouse = export.warehouse("trips_snapshot", "meta_control_watermark")
    watermark = timestamp_ntz_literal(warehouse.mark(gold.FACT_TRIPS_WATERMARK))
    export.store_gold(
        warehouse, export.staged_trips().filter(F.col("start_time") <= watermark)
    )
    return warehouse


def _run_initial_load(export: Export, calendar: Calendar) -> Warehouse:
    warehouse = export.warehouse("trips_snapshot", "weather_snapshot")
    run = new_run()
    run_concurrently(
        export.spark,
        lambda: deploy.publish_calendar(warehouse, calendar),
        lambda: gold.load_weather(warehouse, run),
    )
    gold.load_trips(warehouse, run)
    return warehouse


def _read_fact_with_rebuilt_flag(
    warehouse: Warehouse, rebuilt_dates: set[date | None]
) -> DataFrame:
    fact = warehouse.fact_trips.read().withColumn(
        "day", date_of_key("dim_date_id_trip")
    )
    return fact.withColumn("rebuilt", DateSet.of(rebuilt_dates).hold("day")).drop("day")


def load_dim_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather dimension after its initial load."""
    warehouse = Export(spark, data_dir).warehouse("weather_snapshot")
    gold.load_weather(warehouse, new_run())
    return warehouse.dim_weather.read()


def merge_dim_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge bronze readings newer than the watermark and return the weather dimension."""
    export = Export(spark, data_dir)
    warehouse = export.warehouse("weather_feed", "meta_control_watermark")
    warehouse.dim_weather.overwrite(export.dim_weather())
    gold.load_weather_from_bronze(warehouse, new_run())
    return warehouse.dim_weather.read()


def merge_dim_weather_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a null-safe merge of all bronze readings, including late ones; return affected rows."""
    export = Export(spark, data_dir)
    warehouse = export.warehouse("weather_feed")
    warehouse.dim_weather.overwrite(export.dim_weather())
    return gold.merge_readings(
        warehouse, gold.read_bronze_weather(warehouse), null_safe=True
    )


def load_fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial calendar, weather and trip loads and return the trip fact table."""
    return _run_initial_load(Export(spark, data_dir), Calendar()).fact_trips.read()


def load_fact_trips_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trips after the watermark and return the fact table with ``rebuilt`` dates flagged."""
    warehouse = _prepare_warehouse_at_watermark(Export(spark, data_dir))
    return _read_fact_with_rebuilt_flag(
        warehouse, gold.load_trips(warehouse, new_run())
    )


def resize_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renew an expired calendar and return the fact table with ``rebuilt`` dates flagged."""
    warehouse = _run_initial_load(Export(spark, data_dir), EXPIRED_CALENDAR)
    rebuilt_dates = deploy.resize_calendar(warehouse, RENEWED_CALENDAR)
    gold.load_trips(warehouse, new_run())
    return _read_fact_with_rebuilt_flag(warehouse, rebuilt_dates)


def retract_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back one day's delivery in every layer and return the changes per date key."""
    warehouse = _create_warehouse_with_gold(
        Export(spark, data_dir), "bronze_trips", "trips_snapshot"
    )
    return retract_files(warehouse, new_run(), [BAD_DELIVERY_DATE])


def refresh_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one scheduled refresh of the history and gold tables and return the trip fact table."""
    warehouse = _prepare_refresh_warehouse(Export(spark, data_dir))
    refresh(warehouse, new_run())
    return warehouse.gold().fact_trips


def refresh_mart_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart a refresh after a simulated failure; return each table's size and load progress."""
    warehouse = _prepare_refresh_warehouse(Export(spark, data_dir))
    run = new_run()
    with suppress(SimulatedRefreshFailure):
        refresh(FaultInjectingWarehouse(spark, warehouse.root), run)
    refresh(warehouse, run)
    return get_refresh_status(warehouse)


def stale_fact_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact dates before the watermark that remain out of sync with history after a refresh."""
    warehouse = _prepare_refresh_warehouse(Export(spark, data_dir))
    refresh(warehouse, new_run())
    return stale_dates(warehouse)


def load_files_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new warehouse from CSV files and return monthly trips and distance by weather."""
    export = Export(spark, data_dir)
    landing_dirs = run_concurrently(spark, export.trip_files, export.weather_files)
    model = build_from_files(export.warehouse(), *landing_dirs, new_run()).model
    return model.query(
        ["total_trips", "total_distance_km"], ["year", "month", "weather_main"]
    )


def repair_late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load late-arriving trips missed by the extract window and return the changes per date."""
    warehouse = _create_warehouse_with_gold(
        Export(spark, data_dir), "bronze_trips", "trips_snapshot"
    )
    return repair_trips(warehouse, new_run())


def rematch_late_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load late-arriving readings behind the watermark and return trips whose match changes."""
    return rematch_weather(
        _create_warehouse_with_gold(
            Export(spark, data_dir), "weather_feed", "trips_snapshot"
        )
    )


def read_mart_during_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip totals per date key as read before, during and after an incremental load.

    The ``during`` reader opens gold after the fact table is replaced but before it is published.
    All three are evaluated only after the load, and the first two still return the same results.
    """
    warehouse = _prepare_warehouse_at_watermark(Export(spark, data_dir))
    readers = {"before": warehouse.gold()}
    gold.load_trips(warehouse, new_run())
    readers["during"] = warehouse.gold()
    warehouse.release_gold()
    readers["after"] = warehouse.gold()
    before, during, after = (
        reader.model.query(
            ["total_trips", "total_distance_km"], ["dim_date_id_trip"]
        ).select(
            F.lit(phase).alias("reader"), F.lit(reader.release).alias("release"), "*"
        )
        for phase, reader in readers.items()
    )
    return before.unionByName(during).unionByName(after)
