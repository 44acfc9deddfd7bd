"""Read and write warehouse exports, which provide the input tables for the built-in queries."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokehouse.jobs.deploy import publish_calendar
from spokehouse.jobs.gold import overwrite_fact
from spokehouse.jobs.runs import ENTRY_SCHEMA, Run
from spokehouse.jobs.warehouse import CONTROL_SCHEMA, Warehouse
from spokehouse.operators.measures import StarModel
from spokehouse.operators.watermarks import WATERMARK_SCHEMA
from spokehouse.plans import mart, reports, staging
from spokehouse.plans.feeds import TRIPS, WEATHER, Feed
from spokehouse.session import run_concurrently, new_scratch_path
from spokehouse.sources.csv_files import text_schema
from spokehouse.sources.folders import escape_glob
from spokehouse.sources.replay import export_csv, restore_files
from spokehouse.sources.tables import Table

# Use a fixed run timestamp so that query results are deterministic.
RUN_TIME = datetime(2019, 6, 1)


def _history_schema(feed: Feed) -> str:
    return (
        f"scd_key string, {text_schema(feed.columns)}, scd_start_timestamp timestamp_ntz,"
        " scd_end_timestamp timestamp_ntz, scd_is_current boolean"
    )


_FILE_LINES_SCHEMA = "file_path string, line_no bigint, line_text string"
SCHEMAS = {
    "trip_file_lines": _FILE_LINES_SCHEMA,
    "trip_reexport_lines": _FILE_LINES_SCHEMA,
    "bronze_trips": text_schema(TRIPS.columns),
    "partner_trips": text_schema(TRIPS.columns),
    "weather_feed": text_schema(WEATHER.columns),
    "trips_snapshot": _history_schema(TRIPS),
    "weather_snapshot": _history_schema(WEATHER),
    "meta_control_snapshot": CONTROL_SCHEMA,
    "meta_control_watermark": WATERMARK_SCHEMA,
    "meta_execution_log": ENTRY_SCHEMA,
}
BRONZE_AND_HISTORIES = (
    "bronze_trips",
    "trips_snapshot",
    "weather_feed",
    "weather_snapshot",
)


def new_run() -> Run:
    """Create a run with a new ID and the fixed run timestamp."""
    return Run(time=RUN_TIME)


def _get_warehouse_tables(warehouse: Warehouse) -> dict[str, Table]:
    return {
        "bronze_trips": warehouse.bronze(TRIPS),
        "weather_feed": warehouse.bronze(WEATHER),
        "trips_snapshot": warehouse.history(TRIPS),
        "weather_snapshot": warehouse.history(WEATHER),
        "meta_control_snapshot": warehouse.snapshot_control,
        "meta_control_watermark": warehouse.watermarks,
    }


def export_warehouse(warehouse: Warehouse, data_dir: str) -> None:
    """Export a refreshed warehouse to Parquet, excluding landing files and partner trips."""
    tables = {
        name: table.read() for name, table in _get_warehouse_tables(warehouse).items()
    }
    tables.update(
        meta_control_watermark=warehouse.marks(),
        meta_execution_log=warehouse.log.read(),
    )
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")


class Export:
    """Access to the exported tables in ``data_dir`` and common datasets derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._data_dir = str(data_dir)

    def table(self, name: str) -> DataFrame:
        """Read one of the tables in :data:`SCHEMAS`."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            escape_glob(self._path(name))
        )

    def staged_trips(self, needed: Collection[str] | None = None) -> DataFrame:
        """Return the current, typed trips. Pass ``needed`` to prune raw columns and reduce cost."""
        return staging.staged_trips(self.table("trips_snapshot"), needed)

    def derived_trips(self, needed: Collection[str] | None = None) -> DataFrame:
        """Return the staged trips with their derived columns."""
        return mart.derived_trips(self.staged_trips(needed))

    def dim_weather(self, needed: Collection[str] | None = None) -> DataFrame:
        """Build the initial-load weather dimension. ID, time and location are always included."""
        readings = staging.stage_weather_history(self.table("weather_snapshot"), needed)
        return mart.weather_dimension(readings)

    def for_matching(
        self, trips: Collection[str] = (), weather: Collection[str] = ()
    ) -> tuple[DataFrame, DataFrame]:
        """Return derived trips and the weather dimension with join keys and the given raw columns."""
        return self.derived_trips([*staging.START_POINT, *trips]), self.dim_weather(
            weather
        )

    def model(self, weather: Collection[str] | None = ("weather_main",)) -> StarModel:
        """Build the reporting model from history with the given raw weather columns (all if None)."""
        return reports.build_live_model(
            self.table("trips_snapshot"), partial(self.dim_weather, weather)
        )

    def trip_files(self, archive_table: str = "trip_file_lines") -> str:
        """Restore archived trip files to a scratch landing directory and return its path."""
        return restore_files(self.table(archive_table), new_scratch_path(self.spark))

    def weather_files(self) -> str:
        """Write the weather feed as CSV to a scratch landing directory and return its path."""
        weather_feed = self.table("weather_feed")
        return export_csv(
            weather_feed, "metadata_filename", new_scratch_path(self.spark)
        )

    def warehouse(self, *table_names: str) -> Warehouse:
        """Create a scratch warehouse seeded with the named tables. Only the log is copied."""
        warehouse = Warehouse(self.spark, new_scratch_path(self.spark))
        tables = _get_warehouse_tables(warehouse)
        for name in table_names:
            if name == "meta_execution_log":
                warehouse.log.append(self.table(name))
            else:
                self.lend(name, tables[name])
        return warehouse

    def lend(self, name: str, target_table: Table) -> None:
        """Initialize a warehouse table from an exported table without copying its data."""
        target_table.borrow(self._path(name), StructType.fromDDL(SCHEMAS[name]))

    def store_dimensions(self, warehouse: Warehouse) -> None:
        """Write the calendar and the initial weather dimension without updating watermarks."""
        readings = staging.stage_weather_history(
            self.table("weather_snapshot"), sieve=True
        )
        run_concurrently(
            self.spark,
            lambda: publish_calendar(warehouse),
            lambda: warehouse.dim_weather.overwrite(mart.weather_dimension(readings)),
        )

    def store_gold(self, warehouse: Warehouse, trips: DataFrame | None = None) -> None:
        """Write and publish the gold tables, which exports omit, for ``trips`` (default: all)."""
        self.store_dimensions(warehouse)
        if trips is None:
            trips = staging.staged_trips(self.table("trips_snapshot"), sieve=True)
        overwrite_fact(warehouse, trips)
        warehouse.release_gold()

    def _path(self, name: str) -> str:
        return f"{self._data_dir}/{name}.parquet"
