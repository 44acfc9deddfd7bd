"""Compare exact statistics with NumPy and the standard library, and estimates with exact values."""

import math
import random
import statistics

import numpy as np
import pytest

from spokehouse.operators.statistics import exact_median, fit_linear_regression
from spokehouse.plans.stations import active_bikes
from spokehouse.queries.staging import approx_column_profile
from spokehouse.queries.statements import statement
from spokehouse.queries.stations import approx_active_bikes, approx_frequent_routes
from spokehouse.queries.weather import approx_duration_quantiles
from tests.support import open_export, collect_sorted_tuples

parametrize_exports = pytest.mark.parametrize("data", ["awkward", "sf0.01", "empty"])


def approx_estimate(exact_count: int):
    return pytest.approx(exact_count, rel=0.05, abs=2)


def test_median_within_and_across_value_ranges(frame):
    rng = random.Random(5)
    groups = {
        "one": [7],
        "far apart": [-(10**12), 10**9 + 1],
        "tied": [5, 5, 5, 9],
        "wide": [rng.randrange(-(10**7), 10**7) for _ in range(1000)],
        None: [rng.randrange(50) for _ in range(501)],
    }
    rows = [(key, value) for key, values in groups.items() for value in (*values, None)]
    medians_df = exact_median(
        frame("k string, v bigint", [*rows, ("no values", None)]), ["k"], "v"
    )
    assert dict(medians_df.collect()) == {
        k: statistics.median(v) for k, v in groups.items()
    }


def test_linear_regression_matches_least_squares_and_skips_rank_deficient_groups(frame):
    x1, x2, noise = np.random.default_rng(1).normal(size=(3, 200))
    y = 3 + 2 * x1 - x2 + noise
    x2_by_group = {"free": x2, "constant": np.full(200, 0.1), "collinear": 3 * x1 + 1}
    rows = [
        (k, *map(float, row))
        for k, x2_values in x2_by_group.items()
        for row in zip(y, x1, x2_values)
    ]
    fits_df = fit_linear_regression(
        frame("k string, y double, a double, b double", rows), ["k"], "y", "a", "b"
    )
    coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(
        np.c_[np.ones(200), x1, x2], y
    )
    assert collect_sorted_tuples(fits_df) == [
        pytest.approx(
            ("free", 200, *coefficients, math.sqrt(residual_sum_squares / 200))
        )
    ]


@parametrize_exports
def test_active_bikes(spark, exports, data):
    expected = open_export(exports[data]).sql(f"""
        SELECT coalesce(strftime(d, '%Y%m%d'), m, 'all'), count(*), count(DISTINCT bike_id)
        FROM (
            SELECT *, start_time::DATE AS d, strftime(d, '%Y%m') AS m
            FROM ({statement("cast_trips")})
        )
        WHERE bike_id IS NOT NULL AND start_time IS NOT NULL
        GROUP BY GROUPING SETS (d, m, ())""")
    actual = {
        row.period: row[2:]
        for row in approx_active_bikes(spark, exports[data]).collect()
    }
    assert actual == {
        period: (row_count, approx_estimate(bike_count))
        for period, row_count, bike_count in expected.fetchall()
    }


def test_active_bikes_with_high_cardinality(spark):
    start_time_expr = (
        "TIMESTAMP_NTZ '2019-01-31 00:00:00' + id % 2 * INTERVAL 1 DAY AS start_time"
    )
    result_df = active_bikes(
        spark.range(400_000).selectExpr("id AS bike_id", start_time_expr)
    )
    assert all(
        row.active_bikes == approx_estimate(row.row_count)
        for row in result_df.collect()
    )


@parametrize_exports
def test_frequent_routes(spark, exports, data):
    expected = open_export(exports[data]).sql(f"""
        SELECT start_station_id, end_station_id, count(*) FROM ({statement("cast_trips")})
        WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
        GROUP BY 1, 2 QUALIFY count(*) >= 0.0003 * sum(count(*)) OVER ()""")
    assert collect_sorted_tuples(
        approx_frequent_routes(spark, exports[data])
    ) == sorted(expected.fetchall())


@parametrize_exports
def test_column_profile(spark, exports, data):
    connection = open_export(exports[data])
    profile = approx_column_profile(spark, exports[data]).collect()
    assert len(profile) == 34
    for table, column, *metrics in profile:
        ((*exact_metrics, distinct_count),) = connection.sql(f"""
            SELECT count(*) - count(v), count(*) FILTER (v = ''), count(*) FILTER (length(v) > 255),
                max(length(v)), count(DISTINCT v)
            FROM (SELECT {column} AS v FROM {table})""").fetchall()
        assert metrics == [*exact_metrics, approx_estimate(distinct_count)]
