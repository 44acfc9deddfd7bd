"""Medians, distinct counts, frequent values and regressions with low per-task memory use."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.operators.joins import lookup_join

# HyperLogLog sketches have 2^14 registers, for a standard error of 0.8%.
SKETCH_BITS = 14

_MEDIAN_RANGE_BITS = 16
_COLLINEARITY_THRESHOLD = 1e-12


def exact_median(
    df: DataFrame, keys: Sequence[str], value_column: str, weight: str = "1"
) -> DataFrame:
    """Compute the exact ``median`` of an integer column for each key with a non-null value.

    Each row counts ``weight`` times. Spark's built-in ``median`` holds all of a group's distinct
    values in one task's memory. This instead counts values in coarse ranges, and then sorts only
    the ranges that contain the median.
    """
    value_counts = (
        df.filter(F.col(value_column).isNotNull())
        .groupBy(*keys, F.col(value_column).alias("_value"))
        .agg(F.expr(f"sum({weight}) AS _count"))
        .withColumn("_range", F.shiftright("_value", _MEDIAN_RANGE_BITS))
    )
    contains_median = F.expr(
        "_upto >= (_total + 1) DIV 2 AND _upto - _count <= _total DIV 2"
    )
    key_window = Window.partitionBy(*keys)
    median_ranges = (
        value_counts.groupBy(*keys, "_range")
        .agg(F.sum("_count").alias("_count"))
        .withColumn("_upto", F.sum("_count").over(key_window.orderBy("_range")))
        .withColumn("_total", F.sum("_count").over(key_window))
        .filter(contains_median)
        .select(*keys, "_range", "_total", F.expr("_upto - _count AS _below"))
    )
    range_window = Window.partitionBy(*keys, "_range").orderBy("_value")
    return (
        lookup_join(
            value_counts, median_ranges, [*keys, "_range"], "inner", null_safe=True
        )
        .withColumn("_upto", F.col("_below") + F.sum("_count").over(range_window))
        .filter(contains_median)
        .groupBy(*keys)
        .agg(F.avg("_value").alias("median"))
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_fraction: float
) -> DataFrame:
    """Return combinations of ``columns`` in at least ``min_fraction`` of rows, with ``count``.

    Counts are exact. Each task aggregates its own rows first, so frequent values are the cheapest
    to count.
    """
    counts = df.groupBy(*columns).count()
    return counts.filter(
        F.col("count") >= counts.agg(F.sum("count") * min_fraction).scalar()
    )


def fit_linear_regression(
    df: DataFrame, keys: Sequence[str], y: str, x1: str, x2: str
) -> DataFrame:
    """Fit ``y = intercept + slope1 * x1 + slope2 * x2`` for each key by ordinary least squares.

    A single aggregation computes the means and covariances for the normal equations. The result
    also includes ``rows`` and ``rmse``. A key is omitted if either predictor is constant or the two
    are collinear, since its fit is not unique.
    """
    moments = (
        df.dropna(subset=[y, x1, x2])
        .groupBy(*keys)
        .agg(
            F.count("*").alias("rows"),
            *(
                F.avg(column).alias(name)
                for name, column in (("my", y), ("m1", x1), ("m2", x2))
            ),
            F.var_pop(y).alias("vy"),
            F.var_pop(x1).alias("v1"),
            F.var_pop(x2).alias("v2"),
            F.covar_pop(x1, x2).alias("c12"),
            F.covar_pop(x1, y).alias("c1y"),
            F.covar_pop(x2, y).alias("c2y"),
            ((F.min(x1) < F.max(x1)) & (F.min(x2) < F.max(x2))).alias("inputs_vary"),
        )
    )
    return (
        moments.selectExpr("*", "v1 * v2 - c12 * c12 AS determinant")
        .filter(f"inputs_vary AND determinant > {_COLLINEARITY_THRESHOLD} * v1 * v2")
        .selectExpr(
            "*",
            "(c1y * v2 - c2y * c12) / determinant AS slope1",
            "(c2y * v1 - c1y * c12) / determinant AS slope2",
        )
        .selectExpr(
            *keys,
            "rows",
            "my - slope1 * m1 - slope2 * m2 AS intercept",
            "slope1",
            "slope2",
            "sqrt(greatest(0D, vy - slope1 * c1y - slope2 * c2y)) AS rmse",
        )
    )
