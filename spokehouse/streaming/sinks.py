"""Helpers for writing streaming micro-batches to a warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from spokehouse.jobs.warehouse import Warehouse
from spokehouse.operators.merging import get_new_rows
from spokehouse.session import materialized
from spokehouse.sources.days import DateSet
from spokehouse.sources.tables import Table


def for_each_batch(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` with each micro-batch and its batch ID.

    The stream is checkpointed under ``name``. Each batch is materialized so it is computed only
    once, which also tells Spark whether it is small enough to broadcast in joins with stored tables.
    """

    def process_materialized_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(batch_df) as materialized_df:
            process_batch(materialized_df, batch_id)

    checkpoint_path = f"{warehouse.root}/streams/{name}/checkpoint"
    return stream_df.writeStream.foreachBatch(process_materialized_batch).option(
        "checkpointLocation", checkpoint_path
    )


def exclude_existing_rows(df: DataFrame, table: Table, dates: DateSet) -> DataFrame:
    """Return the distinct rows of ``df`` not yet in ``table``. All rows must fall within ``dates``."""
    return get_new_rows(df, table.read(dates)) if table.exists() else df.distinct()


def process_available_input(writer: DataStreamWriter) -> None:
    """Process all available input, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
