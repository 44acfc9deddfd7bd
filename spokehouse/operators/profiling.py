"""Single-scan column profiling for raw string tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from spokehouse.functions.names import quoted, text_literal
from spokehouse.operators.cleaning import Cast
from spokehouse.operators.statistics import SKETCH_BITS


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggregates: Callable[[str], dict[str, str]],
) -> DataFrame:
    """Return one row per column, with ``column_name`` and that column's named SQL aggregates."""

    def build_summary_expr(name: str) -> str:
        fields = ", ".join(
            f"{sql} AS {alias}" for alias, sql in build_aggregates(name).items()
        )
        return f"struct({text_literal(name)} AS column_name, {fields})"

    summaries = df.selectExpr(
        f"array({', '.join(map(build_summary_expr, columns))}) AS summaries"
    )
    return summaries.selectExpr("inline(summaries)")


def profile_string_columns(df: DataFrame, width: int = 255) -> DataFrame:
    """Count null, empty and overlong strings per column, and estimate the distinct count."""

    def build_aggregates(name: str) -> dict[str, str]:
        column = quoted(name)
        # The HLL sketch ignores empty strings, so that value is counted separately.
        distinct_estimate = (
            f"hll_sketch_estimate(hll_sketch_agg(nullif({column}, ''), {SKETCH_BITS}))"
        )
        return {
            "null_values": f"count_if({column} IS NULL)",
            "empty_values": f"count_if({column} = '')",
            "too_long_values": f"count_if(length({column}) > {width})",
            "max_length": f"max(length({column}))",
            "distinct_values": f"{distinct_estimate} + least(count_if({column} = ''), 1)",
        }

    return aggregate_per_column(df, df.columns, build_aggregates)


def count_cast_failures(df: DataFrame, casts: Sequence[Cast]) -> DataFrame:
    """Count missing values and failed and successful casts per column, with an example failure."""
    flag_columns = {cast.source: f"_reads{index}" for index, cast in enumerate(casts)}
    success_flags = (
        cast.read(cast.source).isNotNull().alias(flag_columns[cast.source])
        for cast in casts
    )

    def build_aggregates(name: str) -> dict[str, str]:
        column = quoted(name)
        cast_failed = f"{column} != '' AND NOT {flag_columns[name]}"
        return {
            "missing_values": f"count_if({column} IS NULL OR {column} = '')",
            "unreadable_values": f"count_if({cast_failed})",
            "readable_values": f"count_if({flag_columns[name]})",
            "example": f"min(IF({cast_failed}, {column}, NULL))",
        }

    return aggregate_per_column(
        df.select("*", *success_flags), list(flag_columns), build_aggregates
    )
