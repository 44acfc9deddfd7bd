"""Join helpers that limit task size when keys are skewed or both sides are large."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.names import quoted, quote_identifiers
from spokehouse.operators.cleaning import normalize_column_case
from spokehouse.session import get_shuffle_partitions

# Sorting this many packed raw rows takes about 250 MB.
_ROWS_PER_TASK = 1_000_000


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    condition: str | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Join ``rows`` to a ``table`` that has few rows per key, on ``keys`` and a SQL ``condition``.

    Spark broadcasts the table if it is small enough. Otherwise adaptive query execution splits
    skewed keys across tasks, but only if both sides come directly from a shuffle, which is not the
    case for a table just grouped by the same keys. Also joining on a hash of the keys forces that
    shuffle, and provides a sort prefix that distinguishes similar string keys.
    """
    rows = normalize_column_case(rows, keys)
    table = normalize_column_case(table, keys)
    row_types = dict(rows.dtypes)
    table_types = dict(table.dtypes)
    if mismatched_keys := [key for key in keys if row_types[key] != table_types[key]]:
        raise TypeError(
            f"Join keys differ in type, so their hashes would too: {mismatched_keys}."
        )
    aliases = {key: f"_lookup_{index}" for index, key in enumerate(keys)}
    equality_op = "<=>" if null_safe else "="
    join_conditions = [
        f"xxhash64({quote_identifiers(keys)}) = xxhash64({quote_identifiers(aliases.values())})",
        *(f"{quoted(key)} {equality_op} {alias}" for key, alias in aliases.items()),
        f"({condition or 'true'})",
    ]
    joined = rows.join(
        table.withColumnsRenamed(aliases), F.expr(" AND ".join(join_conditions)), how
    )
    return joined.drop(*aliases.values())


def estimate_partitions(*tables: DataFrame) -> int:
    """Count the rows in ``tables`` and estimate the partitions needed to sort without spilling."""
    row_count = reduce(DataFrame.union, (table.select() for table in tables)).count()
    return row_count // _ROWS_PER_TASK + 1


def repartition_for_join(
    rows: DataFrame, keys: Sequence[str], partitions: int
) -> DataFrame:
    """Repartition one side of a join by ``keys`` into the required number of ``partitions``.

    If the session already has enough shuffle partitions, leave the shuffle to Spark, which
    coalesces small partitions.
    """
    if partitions <= get_shuffle_partitions(rows.sparkSession):
        return rows
    return rows.repartition(partitions, *map(quoted, keys))
