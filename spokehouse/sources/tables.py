"""Date-partitioned Parquet tables with atomic commits, so a failed job cannot corrupt them.

Overwriting Parquet in place deletes the old files first, and dynamic partition overwrite is not
atomic across partitions. Here Spark writes each change to a new folder, and a small version file
then lists the active partitions. Readers get snapshot isolation, and nothing is deleted.
The date is an ordinary partition column, so Spark handles partition pruning.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokehouse.operators.cleaning import with_columns_evaluated_once
from spokehouse.operators.compact import transform_with_packed_strings
from spokehouse.operators.merging import merge_by_key
from spokehouse.sources.days import DateSet
from spokehouse.sources.folders import Folder, Journal, escape_glob

Transform = Callable[[DataFrame], DataFrame]

_WRITE, _DAY = "table_write", "table_day"

# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one table snapshot.

    ``parts`` maps each date partition to the IDs of the writes that contain its rows. ``base`` is
    the path of external Parquet data that supplies the rows of all other dates. ``notes`` is
    metadata that jobs commit together with the data, such as the last batch ID applied.
    """

    number: int = 0
    schema: dict | None = None
    parts: dict[str, list[str]] = field(default_factory=dict)
    base: str | None = None
    notes: dict = field(default_factory=dict)


class Table:
    """A versioned Parquet table that supports one writer at a time.

    ``day`` computes a row's partition date; without it all rows go to the null partition.
    ``schema`` (DDL) lets a table that was never written be read as empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        schema: str | None = None,
        day: Column | None = None,
    ):
        self.spark = spark
        self.path = str(path)
        self.day = F.lit(None).cast("date") if day is None else day
        self._has_days = day is not None
        self._empty_schema = schema

    def version(self, number: int | None = None) -> TableVersion:
        """Return the given version, or the latest. Version 0 precedes the first write."""
        number = self._versions.latest() if number is None else number
        return TableVersion(**self._versions.read(number)) if number else TableVersion()

    def exists(self) -> bool:
        """Return whether the table has ever been written."""
        return self._versions.latest() > 0

    def columns(self) -> list[str]:
        """Return the stored column names, or an empty list before the first write."""
        snapshot = self.version()
        return self._schema(snapshot).names if snapshot.number else []

    def read(
        self, days: DateSet | None = None, *, version: int | None = None
    ) -> DataFrame:
        """Read a snapshot, optionally filtered to ``days``. Later writes do not affect it."""
        return self._scan(self.version(version), days)

    def read_tail(self) -> DataFrame:
        """Read the latest date and the null partition, enough to find the maximum timestamp."""
        snapshot = self.version()
        nonempty_days = {
            _parse_partition_date(name)
            for name, write_ids in snapshot.parts.items()
            if write_ids
        } - {None}
        return self._scan(
            snapshot,
            (
                DateSet.between(max(nonempty_days), None).or_undated()
                if nonempty_days
                else None
            ),
        )

    def days_of(self, rows: DataFrame) -> list[date | None]:
        """Collect the distinct partition dates of ``rows``. Low cardinality makes this safe."""
        return [day for (day,) in rows.select(self.day).distinct().collect()]

    def changed_days(self, since: int) -> set[date | None]:
        """Return the partition dates written after version ``since``."""
        current_partitions = self.version().parts
        previous_partitions = self.version(since).parts
        return {
            _parse_partition_date(name)
            for name, write_ids in current_partitions.items()
            if write_ids != previous_partitions.get(name)
        }

    def borrow(self, path: str, schema: StructType | None = None) -> None:
        """Shallow clone existing Parquet data. The source files are never copied or modified."""
        schema = schema or self.spark.read.parquet(escape_glob(path)).schema
        self._commit(self.version(), schema, {}, {}, base=Folder(self.spark, path).path)

    def overwrite(
        self, rows: DataFrame, *, sift: Transform | None = None, **notes
    ) -> None:
        """Replace all rows and the schema.

        After all rows are written, ``sift`` receives the null partition and returns the rows to
        keep. Any columns it drops are removed from the table schema. This allows rejected rows to
        be quarantined without computing any row twice.
        """
        snapshot = self.version()
        partitions = self._write(rows)
        if sift:
            null_partition = {_NULL_PARTITION: partitions.pop(_NULL_PARTITION, [])}
            rows = sift(
                self._scan(
                    TableVersion(schema=rows.schema.jsonValue(), parts=null_partition)
                )
            )
            partitions |= self._write(rows)
        self._commit(snapshot, rows.schema, partitions, notes, base=None)

    def append(self, rows: DataFrame, **notes) -> None:
        """Append rows without rewriting existing data."""
        snapshot = self.version()
        if snapshot.base:
            raise ValueError(f"{self.path} holds borrowed rows; use merge or rewrite.")
        updated_partitions = {
            name: snapshot.parts.get(name, []) + write_ids
            for name, write_ids in self._write(rows).items()
        }
        self._commit(snapshot, rows.schema, snapshot.parts | updated_partitions, notes)

    def replace_days(
        self, days: Iterable[date | None], rows: DataFrame, **notes
    ) -> None:
        """Atomically overwrite the partitions for ``days``, creating the table if needed."""
        self._replace(self.version(), set(days), rows, notes)

    def rewrite(
        self, days: Iterable[date | None], transform: Transform, **notes
    ) -> None:
        """Rewrite the partitions for ``days`` by applying ``transform`` to their rows."""
        snapshot, days = self.version(), set(days)
        self._replace(
            snapshot, days, transform(self._scan(snapshot, DateSet.of(days))), notes
        )

    def merge(
        self, batch: DataFrame, keys: Sequence[str], reducer: Transform, /, **notes
    ) -> list[date | None]:
        """Upsert ``batch`` and return its partition dates.

        ``reducer`` combines the batch with the existing rows that have matching ``keys``.
        """
        days = self.days_of(batch)
        if self.exists():
            self.rewrite(
                days,
                lambda existing: merge_by_key(existing, batch, keys, reducer),
                **notes,
            )
        else:
            self.overwrite(reducer(batch), **notes)
        return days

    def note(self, **notes) -> None:
        """Record ``notes`` in a metadata-only commit."""
        snapshot = self.version()
        self._commit(snapshot, self._schema(snapshot), snapshot.parts, notes)

    def publish(self, target: Table) -> None:
        """Overwrite a table in the next layer with this table's rows and commit metadata."""
        snapshot = self.version()
        target.overwrite(self._scan(snapshot), **snapshot.notes)

    @cached_property
    def _versions(self) -> Journal:
        return Journal(self.spark, f"{self.path}/versions")

    def _schema(self, snapshot: TableVersion) -> StructType:
        if snapshot.schema:
            return StructType.fromJson(snapshot.schema)
        if self._empty_schema:
            return StructType.fromDDL(self._empty_schema)
        raise FileNotFoundError(f"There is no table at {self.path}.")

    def _scan(self, snapshot: TableVersion, days: DateSet | None = None) -> DataFrame:
        partition_paths = [
            escape_glob(f"{self.path}/data/{_WRITE}={write_id}/{_DAY}={name}")
            for name, write_ids in snapshot.parts.items()
            for write_id in write_ids
        ]
        rows = self._borrowed(snapshot, dated=bool(days)) if snapshot.base else None
        if partition_paths or rows is None:
            reader = self.spark.read.schema(
                self._schema(snapshot).add(_WRITE, "string").add(_DAY, "date")
            )
            if partition_paths:
                reader = reader.option("basePath", f"{self.path}/data")
            managed_rows = reader.parquet(*partition_paths)
            rows = (
                managed_rows
                if rows is None
                else rows.unionByName(managed_rows, allowMissingColumns=True)
            )
        return (rows.filter(days.hold(_DAY)) if days else rows).drop(_WRITE, _DAY)

    def _borrowed(self, snapshot: TableVersion, dated: bool) -> DataFrame:
        """Read base rows not superseded by a table partition, computing their date if needed."""
        rows = self.spark.read.schema(self._schema(snapshot)).parquet(
            escape_glob(snapshot.base)
        )
        if not (dated or snapshot.parts):
            return rows
        is_superseded = DateSet.of(map(_parse_partition_date, snapshot.parts)).hold(
            _DAY
        )
        return with_columns_evaluated_once(rows, self.day.alias(_DAY)).filter(
            ~is_superseded
        )

    def _write(self, rows: DataFrame) -> dict[str, list[str]]:
        write_id = uuid.uuid4().hex
        output_path = f"{self.path}/data/{_WRITE}={write_id}"
        rows = rows.withColumn(_DAY, self.day)
        if self._has_days:
            rows = transform_with_packed_strings(rows, _rebalance_by_day)
        rows.write.partitionBy(_DAY).parquet(output_path)
        partition_dirs = Folder(self.spark, output_path).names(f"{_DAY}=*")
        return {name.partition("=")[2]: [write_id] for name in partition_dirs}

    def _replace(
        self, snapshot: TableVersion, days: set, rows: DataFrame, notes: dict
    ) -> None:
        cleared = {day.isoformat() if day else _NULL_PARTITION: [] for day in days}
        written = self._write(rows) if days else {}
        if unexpected_partitions := written.keys() - cleared.keys():
            raise ValueError(
                f"Rows fall outside the replaced days, in {sorted(unexpected_partitions)}."
            )
        self._commit(snapshot, rows.schema, snapshot.parts | cleared | written, notes)

    def _commit(
        self,
        snapshot: TableVersion,
        schema: StructType,
        partitions: dict,
        notes: dict,
        **overrides,
    ) -> None:
        next_snapshot = replace(
            snapshot,
            number=snapshot.number + 1,
            schema=schema.jsonValue(),
            parts=partitions,
            notes={**snapshot.notes, **notes},
            **overrides,
        )
        self._versions.add(next_snapshot.number, asdict(next_snapshot))


def _rebalance_by_day(rows: DataFrame) -> DataFrame:
    """Rebalance by date to avoid small files and split skewed dates across tasks."""
    return rows.hint("rebalance", _DAY).sortWithinPartitions(_DAY)


def _parse_partition_date(name: str) -> date | None:
    return None if name == _NULL_PARTITION else date.fromisoformat(name)
