"""Slowly changing dimension (SCD) Type 2 history: one row per version of a key.

The source must have one row per key. The history may be in any state, including duplicate rows or
multiple current versions of a key; rows unaffected by an update pass through unchanged. History
column names are matched case-insensitively.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.names import (
    normalize_name,
    quoted,
    quote_identifiers,
    text_literal,
)
from spokehouse.functions.parsing import read_time
from spokehouse.functions.times import epoch_millis, timestamp_ntz_literal, parse_moment
from spokehouse.operators.cleaning import (
    all_not_null,
    with_columns_evaluated_once,
    deduplicate_by_key,
    normalize_column_case,
)
from spokehouse.operators.compact import pack_strings, transform_with_packed_strings
from spokehouse.operators.joins import (
    lookup_join,
    estimate_partitions,
    repartition_for_join,
)
from spokehouse.operators.sieve import (
    split_by_candidate_keys,
    split_duplicate_candidates,
)
from spokehouse.session import checkpoint

SCD_COLUMNS = ("scd_key", "scd_start_timestamp", "scd_end_timestamp", "scd_is_current")


@dataclass(frozen=True)
class ExtractWindow:
    """A filter on ``column``, parsed as a timestamp, from ``start`` to ``end`` inclusive."""

    column: str
    start: datetime = datetime.min
    end: datetime = datetime.max

    @classmethod
    def of(
        cls, column: str | None, start: str | datetime | None, days: int | None
    ) -> ExtractWindow | None:
        """Create a window ending ``days`` after ``start``, with the end truncated to seconds.

        Return ``None`` if any argument is unset or ``days`` is 0.
        """
        start = None if start is None else parse_moment(start)
        if column is None or start is None or not days:
            return None
        try:
            end = start.replace(microsecond=0) + timedelta(days=days)
        except OverflowError:
            end = datetime.max if days > 0 else datetime.min
        return cls(normalize_name(column), start, end)

    def select(self, df: DataFrame) -> DataFrame:
        """Return the rows inside the window, excluding those with unparseable timestamps."""
        return self.with_side(df).filter("window_side = 'inside'").drop("window_side")

    def with_side(self, df: DataFrame) -> DataFrame:
        """Add ``window_side``: ``before``, ``inside``, ``after`` or ``unreadable``."""
        side_sql = f"""CASE WHEN _time IS NULL THEN 'unreadable'
                        WHEN _time < TIMESTAMP_NTZ '{self.start}' THEN 'before'
                        WHEN _time > TIMESTAMP_NTZ '{self.end}' THEN 'after'
                        ELSE 'inside' END"""
        column = quoted(self.column)
        ((_, dtype),) = df.select(column).dtypes
        timestamp = (
            read_time(column)
            if dtype == "string"
            else F.col(column).cast("timestamp_ntz")
        )
        parsed_df = with_columns_evaluated_once(df, timestamp.alias("_time"))
        return parsed_df.selectExpr("* EXCEPT (_time)", f"{side_sql} AS window_side")


def is_scd_table(columns: Iterable[str]) -> bool:
    """Return whether ``columns`` includes ``scd_key``, ignoring case."""
    return "scd_key" in map(str.lower, columns)


def current_versions(history_df: DataFrame) -> DataFrame:
    """Return the rows flagged as current, regardless of their end timestamp."""
    return history_df.filter("scd_is_current")


def as_of(history_df: DataFrame, keys: Sequence[str], timestamp: datetime) -> DataFrame:
    """Return the latest version of each key that was valid at ``timestamp``."""
    as_of_ts = timestamp_ntz_literal(timestamp)
    end_ts = F.col("scd_end_timestamp")
    is_valid = (F.col("scd_start_timestamp") <= as_of_ts) & (
        end_ts.isNull() | (end_ts > as_of_ts)
    )
    return deduplicate_by_key(
        history_df.filter(is_valid & all_not_null(keys)), keys, ["scd_start_timestamp"]
    )


def create_current_versions(
    df: DataFrame, keys: Sequence[str], run_time: datetime, key_offset_sql: str = "0"
) -> DataFrame:
    """Add SCD columns that mark each row as a current version starting at ``run_time``.

    ``scd_key`` concatenates the key with the run's epoch milliseconds plus ``key_offset_sql``.
    """
    key_suffix_sql = f"string({epoch_millis(run_time)}L + {key_offset_sql})"
    return df.select(
        F.expr(
            f"concat_ws('-', {quote_identifiers(keys)}, {key_suffix_sql}) AS scd_key"
        ),
        "*",
        timestamp_ntz_literal(run_time).alias("scd_start_timestamp"),
        timestamp_ntz_literal(None).alias("scd_end_timestamp"),
        F.expr("true AS scd_is_current"),
    )


def detect_changes(
    source_df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    *,
    partitions: int | None = None,
) -> DataFrame:
    """Compare the source with the current versions, returning one row per key found in either.

    The result has the source's columns and a ``change_type``: ``new``, ``changed``, ``unchanged``
    or ``missing``. Value comparisons are null-safe. A column missing from the history is treated
    as null there; a column dropped from the source is not compared.

    The join is one-to-one, even for a hot key, and runs in at least ``partitions`` tasks so that
    its sorts fit in memory. If ``partitions`` is omitted, it is estimated by counting both sides.
    """
    source_df = normalize_column_case(source_df, keys)
    current_df = _align_current_to_source(history_df, source_df)
    tracked_cols = _get_tracked_columns(source_df, keys)
    partitions = partitions or estimate_partitions(source_df, current_df)
    shared_dtypes = set(source_df.dtypes) & set(current_df.dtypes)
    string_cols = [name for name in tracked_cols if (name, "string") in shared_dtypes]
    other_cols = [name for name in tracked_cols if name not in string_cols]

    def build_row_sql(packed_sql: str) -> str:
        fields = [
            f"{packed_sql if string_cols else 'true'} AS _texts",
            *map(quoted, other_cols),
        ]
        return f"struct({', '.join(fields)})"

    def compare_with_current(packed_df: DataFrame) -> DataFrame:
        collapsed_df = _collapse_current_by_key(
            current_df, keys, build_row_sql(pack_strings(map(quoted, string_cols)))
        )
        return (
            repartition_for_join(packed_df, keys, partitions)
            .withColumn("_sent", F.lit(True))
            .join(
                repartition_for_join(collapsed_df, keys, partitions), list(keys), "full"
            )
            .selectExpr(
                *map(quoted, packed_df.columns),
                _change_type_sql(f"_mixed OR _stored != {build_row_sql('_texts')}"),
            )
        )

    return transform_with_packed_strings(
        source_df, compare_with_current, using=[*keys, *other_cols]
    )


def describe_changes(
    source_df: DataFrame, history_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys of :func:`detect_changes` with ``changed_columns`` and ``current_rows``.

    To identify which columns changed, each is aggregated separately into its maximum per key and
    a flag for whether all current rows have that value.
    """
    source_df = normalize_column_case(source_df, keys)
    agg_exprs = []
    changed_name_exprs = []
    for index, name in enumerate(_get_tracked_columns(source_df, keys)):
        column = quoted(name)
        is_uniform_sql = (
            f"min({column}) <=> max({column}) AND count({column}) IN (0, count(*))"
        )
        agg_exprs += [
            f"max({column}) AS _value{index}",
            f"{is_uniform_sql} AS _uniform{index}",
        ]
        is_unchanged_sql = f"_uniform{index} AND _value{index} <=> {column}"
        changed_name_exprs.append(f"IF({is_unchanged_sql}, NULL, {text_literal(name)})")
    return (
        source_df.selectExpr("*", "true AS _sent")
        .join(
            _aggregate_current_by_key(
                _align_current_to_source(history_df, source_df), keys, agg_exprs
            ),
            list(keys),
            "full",
        )
        .selectExpr(
            "*", f"concat_ws(',', {', '.join(changed_name_exprs) or 'NULL'}) AS _names"
        )
        .selectExpr(
            *map(quoted, keys),
            _change_type_sql("_names != ''"),
            "IF(change_type = 'changed', _names, NULL) AS changed_columns",
            "coalesce(current_rows, 0) AS current_rows",
        )
    )


def get_pending_changes(
    source_df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    *,
    drop_missing: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Return the rows of :func:`detect_changes` that need to be applied to the history."""
    change_types = ["new", "changed", "missing"] if drop_missing else ["new", "changed"]
    changes_df = detect_changes(source_df, history_df, keys, partitions=partitions)
    return changes_df.filter(F.col("change_type").isin(change_types))


def apply_changes(
    history_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    run_time: datetime,
    replacement_offset_ms: int = 1,
) -> DataFrame:
    """Merge the output of :func:`get_pending_changes` into the history.

    Current rows are closed for ``changed`` keys and deleted for ``missing`` keys. Each ``new`` or
    ``changed`` key gets a current row; the timestamp in a replacement's ``scd_key`` is advanced by
    ``replacement_offset_ms``. Columns present on only one side are kept.

    ``changes_df`` is read twice, so consider checkpointing it first.
    """
    history_df = normalize_column_case(history_df, [*changes_df.columns, *SCD_COLUMNS])
    affected_keys_df = changes_df.filter("change_type != 'new'").select(
        *map(quoted, keys), "change_type"
    )
    should_close = F.expr("scd_is_current AND change_type <=> 'changed'")
    end_ts = F.when(should_close, timestamp_ntz_literal(run_time)).otherwise(
        F.col("scd_end_timestamp")
    )
    candidates_df, unaffected_df = split_by_candidate_keys(
        history_df, affected_keys_df, keys
    )
    retained_df = (
        lookup_join(candidates_df, affected_keys_df, keys, null_safe=True)
        .filter("NOT (scd_is_current <=> true AND change_type <=> 'missing')")
        .withColumns(
            {
                "scd_end_timestamp": end_ts,
                "scd_is_current": F.col("scd_is_current") & ~should_close,
            }
        )
        .unionByName(unaffected_df, allowMissingColumns=True)
    )
    key_offset_sql = f"IF(change_type = 'changed', {replacement_offset_ms}, 0)"
    new_versions_df = create_current_versions(
        changes_df.filter("change_type != 'missing'"), keys, run_time, key_offset_sql
    )
    return retained_df.unionByName(new_versions_df, allowMissingColumns=True).drop(
        "change_type"
    )


def update_history(
    history_df: DataFrame | None,
    source_df: DataFrame,
    keys: Sequence[str],
    run_time: datetime,
    *,
    drop_missing: bool = False,
) -> DataFrame:
    """Return the full history after merging a source snapshot, initialising it if none exists."""
    if not keys:
        raise ValueError("A history needs at least one key column.")
    if history_df is None or not is_scd_table(history_df.columns):
        return create_current_versions(source_df, keys, run_time)
    changes_df = checkpoint(
        get_pending_changes(source_df, history_df, keys, drop_missing=drop_missing)
    )
    return apply_changes(history_df, changes_df, keys, run_time)


def _get_tracked_columns(source_df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name for name in source_df.columns if name not in keys]


def _align_current_to_source(history_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return the current versions, adding any missing source columns as nulls."""
    history_df = normalize_column_case(history_df, source_df.columns)
    missing_cols = {
        field.name: F.lit(None).cast(field.dataType)
        for field in source_df.schema
        if field.name not in history_df.columns
    }
    return current_versions(history_df).withColumns(missing_cols)


def _collapse_current_by_key(
    current_df: DataFrame, keys: Sequence[str], row_sql: str
) -> DataFrame:
    """Return one ``_stored`` value of ``row_sql`` per key, flagging conflicts as ``_mixed``.

    Only keys that may have multiple current rows are aggregated; the rest skip the sort.
    """
    candidates_df, unique_df = (
        split_df.selectExpr(*map(quoted, keys), f"{row_sql} AS _row")
        for split_df in split_duplicate_candidates(current_df, keys)
    )
    agg_exprs = ["min(_row) AS _stored", "min(_row) != max(_row) AS _mixed"]
    single_row_exprs = ["1L AS current_rows", "_row AS _stored", "false AS _mixed"]
    unique_df = unique_df.selectExpr(*map(quoted, keys), *single_row_exprs)
    return unique_df.unionByName(
        _aggregate_current_by_key(candidates_df, keys, agg_exprs)
    )


def _aggregate_current_by_key(
    current_df: DataFrame, keys: Sequence[str], agg_exprs: Sequence[str]
) -> DataFrame:
    """Group the current versions by key and compute ``current_rows`` and ``agg_exprs``."""
    by_key = current_df.groupBy(*map(quoted, keys))
    return by_key.agg(*map(F.expr, ["count(*) AS current_rows", *agg_exprs]))


def _change_type_sql(is_changed_sql: str) -> str:
    return f"""CASE WHEN _sent IS NULL THEN 'missing'
                    WHEN current_rows IS NULL THEN 'new'
                    WHEN {is_changed_sql} THEN 'changed'
                    ELSE 'unchanged'
               END AS change_type"""
