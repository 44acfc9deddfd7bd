"""Restore archived deliveries from a table to files, to replay a batch load or a stream."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.names import quote_identifiers
from spokehouse.operators.compact import transform_with_packed_strings
from spokehouse.operators.sequences import with_row_number
from spokehouse.sources.csv_files import CSV_DIALECT
from spokehouse.sources.folders import Folder, escape_glob
from spokehouse.sources.landing import MANIFEST


class FileReplay:
    """Replay ``(file_path, line_no, line_text)`` rows as files in the new folder ``root``.

    An archived path can be any string, so each file is written to a subfolder named after the
    path's hash, and the landing manifest maps it back. Each file must be sorted and written by a
    single task. Range partitioning balances files across tasks by line count, to avoid skew from
    several large files in the same task.
    """

    def __init__(self, lines: DataFrame, root: str):
        self.root = root
        self._lines = lines.withColumn("file", F.md5("file_path"))
        manifest = self._lines.selectExpr(
            "'file=' || file AS subfolder", "file_path"
        ).distinct()
        manifest.write.parquet(f"{root}/{MANIFEST}")

    def deliver(self, num_deliveries: int) -> Iterator[int]:
        """Write the files in several deliveries, not in name order, yielding after each one."""
        for delivery_id in range(num_deliveries):
            (
                self._lines.filter(
                    f"pmod(xxhash64(file_path), {num_deliveries}) = {delivery_id}"
                )
                .repartitionByRange("file")
                .sortWithinPartitions("file", "line_no")
                .select("file", "line_text")
                .write.partitionBy("file")
                .mode("append")
                .options(lineSep="\r\n", maxRecordsPerFile=0, compression="none")
                .text(self.root)
            )
            yield delivery_id


def restore_files(lines: DataFrame, root: str) -> str:
    """Write all files of a :class:`FileReplay` in one delivery and return their root folder."""
    next(FileReplay(lines, root).deliver(1))
    return root


def export_csv(rows: DataFrame, file_column: Column | str, folder: str) -> str:
    """Write one CSV export per value of ``file_column``, splitting large ones into part files."""
    exports = rows.withColumn("export", F.xxhash64(file_column))
    (
        transform_with_packed_strings(
            exports, lambda packed: packed.hint("rebalance", "export")
        )
        .write.partitionBy("export")
        .options(**CSV_DIALECT, quoteAll=True)
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(folder)
    )
    return folder


def assign_deliveries_by_file(
    rows: DataFrame, file_column: str, num_deliveries: int
) -> Column:
    """Assign delivery IDs in ascending file name order, keeping each file in one delivery."""
    names = rows.select(F.col(file_column).alias("name")).dropna().distinct()
    names = with_row_number(names, "name", "number")
    bucket = F.expr(f"(number - 1) * {num_deliveries} DIV {names.count() or 1}")
    lower_bounds = [
        name for _, name in names.groupBy(bucket).agg(F.min("name")).collect()
    ]
    bound_flags = (
        F.when(F.col(file_column) >= name, 1).otherwise(0) for name in lower_bounds
    )
    return F.greatest(sum(bound_flags, F.lit(0)), F.lit(1))


def assign_deliveries_out_of_order(rows: DataFrame, num_deliveries: int) -> Column:
    """Assign delivery IDs by row hash, ignoring event-time order and file boundaries."""
    return F.expr(
        f"pmod(xxhash64({quote_identifiers(rows.columns)}), {num_deliveries})"
    )


class TableReplay:
    """Replay a table into an input folder, one numbered delivery at a time."""

    def __init__(self, rows: DataFrame, delivery_id: Column, folder: str):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._inbox = Folder(self._spark, folder)
        with_delivery = rows.withColumn("delivery", delivery_id)
        with_delivery.write.partitionBy("delivery").parquet(f"{folder}/_waiting")
        if not self._inbox.names("_waiting/delivery=*"):
            rows.limit(0).write.parquet(f"{folder}/_waiting/delivery=0")

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over existing and future deliveries."""
        reader = self._spark.readStream.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(escape_glob(self._inbox.path))

    def deliver(self) -> Iterator[int]:
        """Move each pending delivery into the input folder and yield its ID."""
        pending = self._inbox.names("_waiting/delivery=*")
        for delivery_id in sorted(int(name.partition("=")[2]) for name in pending):
            self._inbox.rename(
                f"_waiting/delivery={delivery_id}", f"delivery-{delivery_id}"
            )
            yield delivery_id
