"""Ordered per-key calculations that avoid sorting all of a key's rows in one task.

A window partitioned only by key sends a skewed key to a single task. These operators split each
key's rows into hourly buckets, process each bucket separately, and then combine the results using
a summary of at most two rows per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.times import hour_start
from spokehouse.operators.joins import lookup_join
from spokehouse.session import checkpoint


def with_previous_row(
    df: DataFrame, keys: Sequence[str], time_column: str, columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the preceding row of the same key.

    The struct is null for each key's first row. ``time_column`` must be unique within a key.
    """
    values = F.struct(*columns)
    bucket_window = Window.partitionBy(*keys, "_slice").orderBy(time_column)
    bucketed = df.withColumn("_slice", hour_start(time_column)).withColumns(
        {
            "previous": F.lag(values).over(bucket_window),
            "_closes": F.lead(time_column).over(bucket_window).isNull(),
        }
    )
    bucket_first_rows = (
        bucketed.withColumn("_opens", F.col("previous").isNull())
        .filter("_opens OR _closes")
        .withColumn(
            "previous",
            F.lag(values).over(Window.partitionBy(*keys).orderBy(time_column)),
        )
        .filter("_opens")
        .drop("_opens")
    )
    return (
        bucketed.filter("previous IS NOT NULL")
        .unionByName(bucket_first_rows)
        .drop("_slice", "_closes")
    )


def group_consecutive_runs(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``columns`` into runs (gaps and islands).

    ``order_by`` is a time column followed by tie-breakers. Each run is one row, with a 1-based
    ``run_no``, its start time ``run_start``, the next run's start time ``run_end`` and its row
    count ``run_rows``.
    """
    time_column = order_by[0]
    bucket_keys = [*keys, "_slice"]
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(*order_by)
    has_changed = ~F.col("_values").eqNullSafe(F.lag("_values").over(bucket_window))
    partial_runs = (
        df.withColumns(
            {"_slice": hour_start(time_column), "_values": F.struct(*columns)}
        )
        .withColumn("_differs", has_changed.cast("int"))
        .withColumn("_piece", F.sum("_differs").over(bucket_window))
        .groupBy(*bucket_keys, "_piece", "_values")
        .agg(F.min(time_column).alias("_start"), F.count("*").alias("_rows"))
    )

    key_window = Window.partitionBy(*keys).orderBy("_slice")
    continues_previous_run = F.col("_opening").eqNullSafe(
        F.lag("_closing").over(key_window)
    )
    bucket_summaries = (
        partial_runs.groupBy(*bucket_keys)
        .agg(
            F.min_by("_values", "_piece").alias("_opening"),
            F.max_by("_values", "_piece").alias("_closing"),
            F.min("_start").alias("_slice_start"),
            F.count("*").alias("_pieces"),
        )
        .withColumn("_new_runs", F.col("_pieces") - continues_previous_run.cast("int"))
        .select(
            *bucket_keys,
            (F.sum("_new_runs").over(key_window) - F.col("_pieces")).alias(
                "_runs_before"
            ),
            F.lead("_slice_start").over(key_window).alias("_next_slice_start"),
        )
    )

    next_start = F.lead("_start").over(
        Window.partitionBy(*bucket_keys).orderBy("_piece")
    )
    return (
        lookup_join(
            partial_runs.withColumn("_next_start", next_start),
            bucket_summaries,
            bucket_keys,
            null_safe=True,
        )
        .groupBy(*keys, F.expr("_runs_before + _piece AS run_no"), "_values")
        .agg(
            F.min("_start").alias("run_start"),
            F.max_by(F.coalesce("_next_start", "_next_slice_start"), "_slice").alias(
                "run_end"
            ),
            F.sum("_rows").alias("run_rows"),
        )
        .select(*keys, "run_no", "_values.*", "run_start", "run_end", "run_rows")
    )


def with_row_number(df: DataFrame, order_by: str, output_column: str) -> DataFrame:
    """Number rows from 1 by the unique column ``order_by``, avoiding a single-partition sort."""
    sorted_df = checkpoint(
        df.orderBy(order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted_df.groupBy("_range").agg(
        F.count("*").alias("size"), F.max("_serial").alias("end")
    )
    offset = F.sum("size").over(Window.orderBy("_range")) - F.col("end")
    with_offsets = sorted_df.join(
        partition_stats.select("_range", offset.alias("_shift")), "_range"
    )
    return with_offsets.selectExpr(
        "* EXCEPT (_range, _serial, _shift)", f"_serial + _shift AS {output_column}"
    )
