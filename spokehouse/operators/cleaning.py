"""Renaming, casting, filtering and deduplicating raw rows."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.names import normalize_name, quoted, text_literal
from spokehouse.operators.compact import (
    pack_strings,
    split_packed_string,
    unpack_string,
)
from spokehouse.operators.sieve import split_duplicate_candidates


@dataclass(frozen=True)
class Cast:
    """A column cast: the output ``name``, the ``source`` string column and its parser."""

    name: str
    source: str
    read: Callable[[str], Column]

    @property
    def column(self) -> Column:
        """The parsed column, aliased to ``name``."""
        return self.read(self.source).alias(self.name)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Replace spaces in column names with underscores."""
    return df.toDF(*map(normalize_name, df.columns))


def normalize_column_case(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Rename columns to match ``names`` where they differ only in case, which Spark ignores."""
    canonical_names = {name.lower(): name for name in names}
    columns = df.columns
    renamed_cols = [canonical_names.get(name.lower(), name) for name in columns]
    return df if renamed_cols == columns else df.toDF(*renamed_cols)


def empty_as_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    return df.selectExpr(
        *(
            (
                f"nullif({quoted(name)}, '') AS {quoted(name)}"
                if dtype == "string"
                else quoted(name)
            )
            for name, dtype in df.dtypes
        )
    )


def with_columns_evaluated_once(df: DataFrame, *columns: Column) -> DataFrame:
    """Add expensive aliased columns, such as parsed keys, evaluating each only once.

    Catalyst inlines a projected expression into every filter that it pushes down, which would parse
    the same string repeatedly. It does not inline the output of a generator.
    """
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when none of ``columns`` is null."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    needed: Collection[str] | None = None,
    *,
    sieve: bool = False,
) -> DataFrame:
    """Keep the greatest row per key, ordered by ``order_by`` and then all columns left to right.

    Nulls sort lowest, and null keys are grouped like any other. The ordering is total, so the
    result does not depend on row order and batches can be deduplicated in any sequence. Partial
    aggregation reduces each task's rows before the shuffle, even for skewed keys.

    Spark cannot prune tie-breaker columns. Those ordered after the last ``needed`` column cannot
    affect its value, so they are neither read nor shuffled, and using one raises an error.

    With ``sieve``, rows with a unique key bypass the sort and the shuffle. This costs two extra
    scans and is worthwhile for wide, materialised rows with few duplicate keys.
    """
    df = normalize_column_case(df, [*keys, *order_by, *(needed or ())])
    if sieve:
        candidates_df, unique_df = split_duplicate_candidates(df, keys)
        return unique_df.unionByName(
            deduplicate_by_key(candidates_df, keys, order_by, needed)
        )
    sort_cols = [
        *order_by,
        *(c for c in df.columns if c not in keys and c not in order_by),
    ]
    while needed is not None and sort_cols and sort_cols[-1] not in needed:
        sort_cols.pop()
    if sort_cols:
        deduplicated_df = _max_values_by_key(df, keys, sort_cols)
    else:
        deduplicated_df = df.selectExpr(*map(quoted, keys)).distinct()

    def build_select_expr(name: str, dtype: str) -> str:
        if name in keys or name in sort_cols:
            return quoted(name)
        error = text_literal(f"{name} is used, but was not listed as needed.")
        return f"CAST(raise_error({error}) AS {dtype}) AS {quoted(name)}"

    return deduplicated_df.selectExpr(
        *(build_select_expr(name, dtype) for name, dtype in df.dtypes)
    )


def _max_values_by_key(
    df: DataFrame, keys: Sequence[str], sort_cols: Sequence[str]
) -> DataFrame:
    """Return the max ``sort_cols`` tuple per key, packing adjacent strings for the shuffle."""
    dtypes = dict(df.dtypes)
    group_cols = list(map(quoted, keys))
    fields, pack_exprs, split_exprs, value_exprs = [], {}, {}, {}
    for is_string, adjacent_cols in groupby(
        sort_cols, key=lambda name: dtypes.get(name) == "string"
    ):
        names = list(map(quoted, adjacent_cols))
        if is_string and len(names) > 1:
            field = f"_texts{len(fields)}"
            fields.append(field)
            pack_exprs[field] = F.expr(pack_strings(names))
            split_exprs[field] = split_packed_string(f"_winner.{field}", len(names))
            value_exprs |= {
                name: unpack_string(field, index) for index, name in enumerate(names)
            }
        else:
            fields += names
            value_exprs |= {name: f"_winner.{name}" for name in names}
    max_struct = F.expr(f"max(struct({', '.join(fields)})) AS _winner")
    max_df = (
        df.withColumns(pack_exprs)
        .groupBy(*group_cols)
        .agg(max_struct)
        .withColumns(split_exprs)
    )
    non_key_exprs = (
        f"{expr} AS {name}"
        for name, expr in value_exprs.items()
        if name not in group_cols
    )
    return max_df.selectExpr(*group_cols, *non_key_exprs)
