"""Upserts and conditional merges implemented with joins."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.names import quoted, quote_identifiers
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.sieve import split_by_candidate_keys


def upsert_by_key(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``batch`` into ``target``, fully replacing all target rows with a matching key.

    ``batch`` must have one row per key. Key comparison is null-safe.
    """
    candidates, unaffected = split_by_candidate_keys(target, batch, keys)
    unmatched = lookup_join(
        candidates, batch.select(*map(quoted, keys)), keys, "anti", null_safe=True
    )
    return unmatched.unionByName(unaffected).unionByName(
        batch, allowMissingColumns=True
    )


def merge_by_key(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``merge_fn`` to the union of the batch and matching target rows; keep the rest."""
    batch_keys = batch.select(*map(quoted, keys)).distinct()
    candidates, unaffected = split_by_candidate_keys(target, batch, keys)
    matched, unmatched = (
        lookup_join(candidates, batch_keys, keys, how, null_safe=True)
        for how in ("semi", "anti")
    )
    merged = merge_fn(matched.unionByName(batch, allowMissingColumns=True))
    return unmatched.unionByName(unaffected).unionByName(
        merged, allowMissingColumns=True
    )


def get_new_rows(batch: DataFrame, target: DataFrame) -> DataFrame:
    """Return the distinct rows of ``batch`` that are not in ``target``.

    A single aggregation removes both duplicates and existing rows. The target is prefiltered to
    the rows that may be in the batch.
    """
    columns = list(map(quoted, batch.columns))
    candidates, _ = split_by_candidate_keys(
        target.to(batch.schema.toNullable()), batch, batch.columns
    )
    combined = batch.selectExpr("*", "true AS _new").union(
        candidates.selectExpr("*", "false")
    )
    return (
        combined.groupBy(*columns)
        .agg(F.expr("every(_new) AS _new"))
        .filter("_new")
        .drop("_new")
    )


def compute_merge_changes(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    compare_columns: Sequence[str],
    update_columns: Sequence[str],
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Return the post-merge values of inserted and updated rows, with their ``merge_action``.

    Both sides must have one row per key. An unmatched source row is ``inserted``. A matched row is
    ``updated`` if any of ``compare_columns`` differs, taking ``update_columns`` from the source.
    Changes to or from null are detected only with ``null_safe``.
    """
    value_columns = [name for name in target.columns if name not in keys]
    existing = target.selectExpr(
        *map(quoted, keys), f"struct({quote_identifiers(value_columns)}) AS _stored"
    )
    inequality_op = "IS DISTINCT FROM" if null_safe else "!="
    has_changed = " OR ".join(
        f"{quoted(name)} {inequality_op} _stored.{quoted(name)}"
        for name in compare_columns
    )

    def build_merge_expr(name: str) -> str:
        column = quoted(name)
        if name in keys or name in update_columns:
            return column
        return f"IF(_stored IS NULL, {column}, _stored.{column}) AS {column}"

    return (
        lookup_join(source, existing, keys, null_safe=True)
        .filter(f"_stored IS NULL OR {has_changed}")
        .selectExpr(
            *map(build_merge_expr, target.columns),
            "IF(_stored IS NULL, 'inserted', 'updated') AS merge_action",
        )
    )


def conditional_merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    compare_columns: Sequence[str],
    update_columns: Sequence[str],
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Return the full target with :func:`compute_merge_changes` applied. No rows are deleted."""
    changes = compute_merge_changes(
        target, source, keys, compare_columns, update_columns, null_safe=null_safe
    )
    return upsert_by_key(target, changes.drop("merge_action"), keys)
