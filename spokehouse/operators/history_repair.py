"""Repair SCD Type 2 history by closing gaps and reopening superseded versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.names import quoted
from spokehouse.functions.times import timestamp_ntz_literal
from spokehouse.operators.cleaning import all_not_null, deduplicate_by_key
from spokehouse.operators.history import current_versions
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.sieve import split_by_candidate_keys

_START = "scd_start_timestamp"
_END = "scd_end_timestamp"
_CURRENT = "scd_is_current"


def deduplicate_versions(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the highest-sorting row per key and start time, dropping rows with any null key."""
    return deduplicate_by_key(history.filter(all_not_null(keys)), [*keys, _START])


def rebuild_validity_intervals(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """End each version at the start of the next, and mark the latest as current.

    Changed rows are flagged as ``repaired``. ``versions`` must be unique by key and start time, so
    a window partition holds at most one row per snapshot run.
    """
    next_start = F.lead(_START).over(
        Window.partitionBy(*map(quoted, keys)).orderBy(_START)
    )
    is_valid = F.col(_END).eqNullSafe(next_start) & F.col(_CURRENT).eqNullSafe(
        next_start.isNull()
    )
    return versions.withColumns(
        {_END: next_start, _CURRENT: next_start.isNull(), "repaired": ~is_valid}
    )


def find_keys_to_repair(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that need repair, including keys that contain nulls.

    These are the keys that :func:`deduplicate_versions` or :func:`rebuild_validity_intervals`
    would change.
    """
    versions = history.groupBy(*map(quoted, keys), _START).agg(
        F.max(_END).alias(_END),
        F.max(_CURRENT).alias(_CURRENT),
        F.count("*").alias("rows"),
    )
    invalid_versions = rebuild_validity_intervals(versions, keys).filter(
        F.expr("repaired OR rows > 1") | ~all_not_null(keys)
    )
    return invalid_versions.select(*map(quoted, keys)).distinct()


def find_versions_to_restore(
    remaining: DataFrame, removed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the latest remaining version of each key whose current rows were all ``removed``."""
    affected_keys = current_versions(removed).select(*map(quoted, keys)).distinct()
    candidates, _ = split_by_candidate_keys(remaining, affected_keys, keys)
    latest_versions = deduplicate_by_key(
        lookup_join(candidates, affected_keys, keys, "semi"), keys, [_CURRENT, _START]
    )
    return latest_versions.filter(~F.col(_CURRENT))


def reopen_versions(
    history: DataFrame, versions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the history with one copy of each row in ``versions`` reopened as current."""
    version_keys = versions.select(*map(quoted, keys))
    candidates, unaffected = split_by_candidate_keys(history, versions, keys)
    unmatched = lookup_join(candidates, version_keys, keys, "anti")
    other_versions = lookup_join(candidates, version_keys, keys, "semi").exceptAll(
        versions
    )
    reopened = versions.withColumns(
        {_END: timestamp_ntz_literal(None), _CURRENT: F.lit(True)}
    )
    return (
        unmatched.unionByName(unaffected)
        .unionByName(other_versions)
        .unionByName(reopened)
    )
