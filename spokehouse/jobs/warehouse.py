"""Warehouse storage layout: bronze, silver, gold, control and quarantine tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.times import date_of_key
from spokehouse.jobs.runs import ExecutionLog, Run
from spokehouse.operators.measures import StarModel
from spokehouse.operators.merging import upsert_by_key
from spokehouse.operators.watermarks import (
    DEFAULT_WATERMARK,
    WATERMARK_SCHEMA,
    resolve_watermarks,
    set_watermark,
)
from spokehouse.plans.calendar import Calendar
from spokehouse.plans.feeds import FEEDS, Feed
from spokehouse.plans.reports import build_star_model
from spokehouse.sources.csv_files import text_schema
from spokehouse.sources.folders import Journal
from spokehouse.sources.tables import Table

CONTROL_SCHEMA = (
    "bronze_lakehouse_name string, silver_warehouse_name string, source_table_name string,"
    " key_columns string, timestamp_column_name string, extract_timestamp_from timestamp_ntz,"
    " extract_range_in_days int, is_active boolean, last_updated_at timestamp_ntz"
)
_GOLD_TABLES = ("fact_trips", "dim_date", "dim_weather")


@dataclass(frozen=True)
class Gold:
    """The gold tables pinned to one release, isolated from later loads."""

    release: int
    readers: Mapping[str, Callable[..., DataFrame]]

    @property
    def fact_trips(self) -> DataFrame:
        """The trip fact table."""
        return self.readers["fact_trips"]()

    @property
    def dim_date(self) -> DataFrame:
        """The date dimension."""
        return self.readers["dim_date"]()

    @property
    def dim_weather(self) -> DataFrame:
        """The weather dimension."""
        return self.readers["dim_weather"]()

    @property
    def model(self) -> StarModel:
        """The reporting model for this release. It reads only the dates that a query selects."""
        read_fact, read_dates, read_weather = map(self.readers.get, _GOLD_TABLES)
        return build_star_model(
            lambda columns, days: read_fact(days), read_dates, read_weather
        )


class Warehouse:
    """Provides access to the tables under ``root``. Creating an instance performs no I/O.

    ``feeds`` are the source tables that the control table may reference.
    """

    def __init__(
        self, spark: SparkSession, root: str, feeds: Mapping[str, Feed] = FEEDS
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.feeds = feeds
        self.snapshot_control = self.table(
            "control/meta_control_snapshot", schema=CONTROL_SCHEMA
        )
        self.watermarks = self.table(
            "control/meta_control_watermark", schema=WATERMARK_SCHEMA
        )
        self.table_marks = self.table("control/table_marks", schema=WATERMARK_SCHEMA)
        self.log = ExecutionLog(spark, f"{self.root}/control/meta_execution_log")
        self.dim_date = self.table("gold/dim_date")
        self.dim_weather = self.table("gold/dim_weather", day=F.col("date_readable"))
        self.fact_trips = self.table(
            "gold/fact_trips", day=date_of_key("dim_date_id_trip")
        )

    def table(
        self, name: str, *, schema: str | None = None, day: Column | None = None
    ) -> Table:
        """Return the table at ``name``, relative to the warehouse root."""
        return Table(self.spark, f"{self.root}/{name}", schema=schema, day=day)

    def bronze(self, feed: Feed) -> Table:
        """Return a feed's raw table, which is empty until the first load."""
        schema = text_schema(feed.columns)
        return self.table(f"bronze/{feed.name.lower()}", schema=schema, day=feed.day)

    def history(self, feed: Feed, layer: str = "silver") -> Table:
        """Return a feed's SCD history table."""
        return self.table(f"{layer}/{feed.name.lower()}_snapshot", day=feed.day)

    def source_history(self, name: str) -> Table:
        """Return the SCD history table of a source that is not a feed.

        Its key may not include a timestamp, so versions are partitioned by end date. A
        snapshot then rewrites only the current versions, whose partition date is null.
        """
        end_date = F.expr("IF(scd_is_current, NULL, date(scd_end_timestamp))")
        return self.table(f"silver/{name.lower()}_snapshot", day=end_date)

    def quarantine(self, name: str) -> Table:
        """Return the table of rows rejected by a stage."""
        return self.table(f"quarantine/{name}")

    def set_aside(self, name: str, rejected_df: DataFrame, batch: str) -> None:
        """Quarantine rows, tagged with their run or batch id, skipping any already quarantined."""
        table = self.quarantine(name)
        audit_columns = {
            "refused_by": F.lit(batch),
            "reject_id": F.md5(F.to_json(F.struct("*"))),
        }
        rejected_df = rejected_df.withColumns(audit_columns)
        if table.exists():
            existing_df = table.read()
            new_df = rejected_df.join(
                existing_df.select("reject_id"), "reject_id", "anti"
            )
            rejected_df = existing_df.limit(0).unionByName(
                new_df, allowMissingColumns=True
            )
        table.append(rejected_df)

    def calendar(self) -> Calendar:
        """Return the date range of the deployed calendar."""
        if not (metadata := self.dim_date.version().notes):
            raise FileNotFoundError(
                f"The warehouse at {self.root} has not been deployed."
            )
        return Calendar.parse(metadata["calendar"])

    def marks(self) -> DataFrame:
        """Return the watermarks of all entities."""
        return upsert_by_key(
            self.watermarks.read(), self.table_marks.read(), ["entity_name"]
        )

    def mark(self, entity: str) -> datetime:
        """Return an entity's watermark, or the default if it has none."""
        for table in filter(Table.exists, (self.table_marks, self.watermarks)):
            if (
                rows := resolve_watermarks(table.read())
                .filter(F.col("entity_name") == entity)
                .collect()
            ):
                return rows[0].mark or DEFAULT_WATERMARK
        return DEFAULT_WATERMARK

    def store_mark(self, entity: str, watermark: datetime | None, run: Run) -> None:
        """Update a table's watermark, stored separately from the many per-bike watermarks.

        Does nothing if ``watermark`` is None.
        """
        if watermark is not None:
            watermarks_df = set_watermark(
                self.table_marks.read(), entity, watermark, run.time
            )
            self.table_marks.overwrite(watermarks_df.coalesce(1))

    def release_gold(self) -> None:
        """Atomically publish the current versions of all three gold tables for reporting."""
        releases = self._releases()
        versions = {name: getattr(self, name).version().number for name in _GOLD_TABLES}
        releases.add(releases.latest() + 1, versions)

    def latest_release(self) -> int:
        """Return the latest release number, or 0 if there are no releases."""
        return self._releases().latest()

    def gold(self, release: int | None = None) -> Gold:
        """Return the given gold release, defaulting to the latest."""
        if not (release := release or self.latest_release()):
            raise FileNotFoundError(f"Gold has never been released at {self.root}.")
        versions = self._releases().read(release)
        readers = {
            n: partial(getattr(self, n).read, version=versions[n]) for n in _GOLD_TABLES
        }
        return Gold(release, readers)

    def _releases(self) -> Journal:
        return Journal(self.spark, f"{self.root}/gold/releases")
