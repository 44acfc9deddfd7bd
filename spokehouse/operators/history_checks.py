"""Integrity checks and column change statistics for SCD Type 2 history tables.

Both operators aggregate each key's rows by version timestamps before sorting them, so a window
partition holds about one row per snapshot run, regardless of how many rows the key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.names import quoted, quote_identifiers
from spokehouse.operators.cleaning import (
    all_not_null,
    deduplicate_by_key,
    normalize_column_case,
)
from spokehouse.operators.history import SCD_COLUMNS
from spokehouse.operators.profiling import aggregate_per_column


def find_invalid_keys(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that fail SCD Type 2 integrity checks.

    A valid key has exactly one current version and no duplicate rows, inconsistent current flags,
    overlaps or gaps.
    """
    key_columns = list(map(quoted, keys))
    row_counts = (
        history.filter(all_not_null(keys))
        .groupBy(*map(quoted, history.columns))
        .count()
    )
    intervals = row_counts.groupBy(
        *key_columns,
        F.col("scd_start_timestamp").alias("opened"),
        F.col("scd_end_timestamp").alias("closed"),
    ).agg(
        F.expr("count(*) AS versions"),
        F.expr("count_if(scd_is_current) AS current_versions"),
        F.expr("sum(`count` - 1) AS repeated_rows"),
        F.expr(
            "count_if(scd_is_current != (scd_end_timestamp IS NULL)) AS flag_conflicts"
        ),
    )
    key_window = Window.partitionBy(*key_columns).orderBy(
        "opened", F.asc_nulls_last("closed")
    )

    def count_adjacent_pairs(condition: str) -> str:
        """Build SQL counting adjacent version pairs that match, within and between intervals."""
        within_interval = f"IF({condition.format(next='opened')}, versions - 1, 0)"
        between_intervals = f"IF(next_opened IS NOT NULL AND ({condition.format(next='next_opened')}), 1, 0)"
        return f"sum({within_interval} + {between_intervals})"

    count_columns = ("versions", "current_versions", "repeated_rows", "flag_conflicts")
    return (
        intervals.withColumn("next_opened", F.lead("opened").over(key_window))
        .groupBy(*key_columns)
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            F.expr(count_adjacent_pairs("closed IS NULL OR closed > {next}")).alias(
                "overlap_count"
            ),
            F.expr(count_adjacent_pairs("closed < {next}")).alias("gap_count"),
        )
        .filter(
            "current_versions != 1"
            " OR repeated_rows + flag_conflicts + overlap_count + gap_count > 0"
        )
    )


def count_column_changes(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count filled, cleared, altered and unchanged values between versions, per tracked column."""
    history = normalize_column_case(history, [*keys, *SCD_COLUMNS])
    tracked_columns = [
        name for name in history.columns if name not in (*keys, *SCD_COLUMNS)
    ]
    versions = deduplicate_by_key(
        history.filter(all_not_null(keys)), [*keys, "scd_start_timestamp"]
    )
    key_window = Window.partitionBy(*map(quoted, keys)).orderBy("scd_start_timestamp")
    values = F.expr(f"struct({quote_identifiers(tracked_columns)})")
    version_pairs = versions.select(
        values.alias("old"), F.lead(values).over(key_window).alias("new")
    )

    def build_aggregates(name: str) -> dict[str, str]:
        old = f"old.{quoted(name)}"
        new = f"new.{quoted(name)}"
        return {
            "filled": f"count_if({old} IS NULL AND {new} IS NOT NULL)",
            "cleared": f"count_if({old} IS NOT NULL AND {new} IS NULL)",
            "altered": f"count_if({old} != {new})",
            "unchanged": f"count_if({old} <=> {new})",
        }

    return aggregate_per_column(
        version_pairs.filter("new IS NOT NULL"), tracked_columns, build_aggregates
    )
