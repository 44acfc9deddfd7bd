"""Shared helpers for ingesting landing files: batching, processed-file tracking and quarantine."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.jobs.warehouse import Warehouse
from spokehouse.operators.joins import lookup_join

FILES_PER_BATCH = 500


class FileLedger:
    """Tracks the files a job has processed. A file modified since then is treated as new."""

    _SCHEMA = (
        "file_uri string, file_path string, file_bytes long, modified_at timestamp"
    )

    def __init__(self, warehouse: Warehouse, name: str):
        self._table = warehouse.table(f"control/read_files/{name}", schema=self._SCHEMA)

    def unread(self, files_df: DataFrame) -> DataFrame:
        """Return the files in ``files_df`` that have not been processed yet."""
        processed_df = self._table.read()
        return lookup_join(
            files_df, processed_df, processed_df.columns, "anti", null_safe=True
        )

    def enter(self, files_df: DataFrame) -> None:
        """Mark the files in ``files_df`` as processed."""
        self._table.append(files_df.select(*self._table.read(version=0).columns))


def iter_file_batches(
    files_df: DataFrame, key_column: str, batch_size: int, limit: int | None = None
) -> Iterator[tuple[list[str], DataFrame]]:
    """Yield sorted batches of up to ``batch_size`` distinct ``key_column`` values and their files.

    ``limit`` caps the total number of values across all batches.
    """
    remaining = math.inf if limit is None else limit
    while remaining > 0:
        batch_keys = [
            key
            for (key,) in files_df.select(key_column)
            .distinct()
            .sort(key_column)
            .take(min(batch_size, remaining))
        ]
        if not batch_keys:
            return
        yield batch_keys, files_df.filter(F.col(key_column) <= batch_keys[-1])
        files_df = files_df.filter(F.col(key_column) > batch_keys[-1])
        remaining = remaining - batch_size if len(batch_keys) == batch_size else 0


def get_valid_records(records_df: DataFrame) -> DataFrame:
    """Return the valid records, with their source file name as ``meta_filename``."""
    valid_df = records_df.filter("reject_reason IS NULL").drop(
        "file_path", "line", "reject_reason"
    )
    return valid_df.withColumnRenamed("file_name", "meta_filename")


def quarantine_records(
    warehouse: Warehouse, name: str, records_df: DataFrame, batch: str
) -> None:
    """Quarantine each rejected line with its source file and reject reason."""
    rejected_df = records_df.filter("reject_reason IS NOT NULL")
    quarantine_df = rejected_df.selectExpr(
        "file_path", "file_name AS meta_filename", "line", "reject_reason"
    )
    warehouse.set_aside(name, quarantine_df, batch)
