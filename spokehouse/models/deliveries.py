"""Anomaly detection for delivered trip files.

A file name starts with its delivery date as ``yyyyMMdd``; the rest identifies its series, such as
a service area. Trips are aggregated per file in one pass, and all fitting uses those summaries.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.geo import geo_bucket
from spokehouse.models.demand import IS_RAIN_SQL, IS_SNOW_SQL
from spokehouse.operators.cleaning import all_not_null
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.statistics import fit_linear_regression
from spokehouse.plans.mart import TRIP_LOCATION_KEY, select_readings_by_location
from spokehouse.plans.staging import START_POINT, TRIP_CASTS, TRIP_KEY
from spokehouse.session import checkpoint

_DATE_PREFIX = "^[0-9]{8}"
# Converts a median absolute deviation (MAD) to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826


def _summarize_files(bronze_df: DataFrame, period_days: int) -> DataFrame:
    """Compute each file's row count, late and bad row shares, and most common start location."""
    date_prefix_sql = f"regexp_substr(meta_filename, '{_DATE_PREFIX}')"
    typed_df = bronze_df.select(
        "meta_filename",
        F.expr(f"try_to_date({date_prefix_sql}, 'yyyyMMdd') AS delivery_date"),
        *(cast.column for cast in TRIP_CASTS),
        *(
            F.expr(f"trim({cast.source}) != '' AS sent_{cast.name}")
            for cast in TRIP_CASTS
        ),
    )
    cast_failures = (
        F.expr(f"sent_{cast.name} AND {cast.name} IS NULL") for cast in TRIP_CASTS
    )
    buckets = map(geo_bucket, START_POINT)
    by_location = typed_df.withColumns(dict(zip(TRIP_LOCATION_KEY, buckets))).groupBy(
        "meta_filename", "delivery_date", *TRIP_LOCATION_KEY
    )
    return (
        by_location.agg(
            F.count("*").alias("rows"),
            F.expr(
                f"count_if(date(start_time) < delivery_date - {period_days}) AS late"
            ),
            F.count_if(reduce(or_, cast_failures, ~all_not_null(TRIP_KEY))).alias(
                "bad"
            ),
        )
        .groupBy("meta_filename", "delivery_date")
        .agg(
            F.expr("sum(rows) AS row_count"),
            F.expr("sum(late) / sum(rows) AS late_share"),
            F.expr("sum(bad) / sum(rows) AS bad_share"),
            F.max(F.struct("rows", *TRIP_LOCATION_KEY)).alias("main"),
        )
        .withColumns({name: F.col(f"main.{name}") for name in TRIP_LOCATION_KEY})
        .withColumn("series", F.regexp_replace("meta_filename", _DATE_PREFIX, ""))
    )


def _compute_wet_weather_shares(weather_df: DataFrame, period_days: int) -> DataFrame:
    """Compute the prior period's share of wet readings per location and possible delivery date."""
    daily_df = (
        select_readings_by_location(weather_df, ["date_readable", "weather_main"])
        .groupBy(*TRIP_LOCATION_KEY, "date_readable")
        .agg(F.expr(f"avg(int({IS_RAIN_SQL} OR {IS_SNOW_SQL})) AS wet"))
    )
    delivery_dates_sql = (
        f"explode(sequence(date_readable + 1, date_readable + {period_days}))"
    )
    return (
        daily_df.withColumn("delivery_date", F.expr(delivery_dates_sql))
        .groupBy(*TRIP_LOCATION_KEY, "delivery_date")
        .agg(F.avg("wet").alias("wet"))
    )


def _add_series_baselines(files_df: DataFrame) -> DataFrame:
    """Add per-series medians and each file's deviation from the median wetness and date."""

    def series_median(value_sql: str) -> Column:
        return F.expr(f"percentile_approx({value_sql}, 0.5)").over(
            Window.partitionBy("series")
        )

    epoch_day_sql = "unix_date(delivery_date)"
    return files_df.withColumns(
        {
            "usual_rows": series_median("row_count"),
            "usual_late": series_median("late_share"),
            "usual_bad": series_median("bad_share"),
            "wetness": F.col("wet") - series_median("wet"),
            "days": F.expr(epoch_day_sql) - series_median(epoch_day_sql),
        }
    ).fillna(0, ["wetness", "days"])


def _with_expected_rows(files_df: DataFrame) -> DataFrame:
    """Fit ``expected_rows`` on wetness and time, clipping training volumes to 0.5-2x the median."""
    log_ratio = F.expr("greatest(-ln(2), least(ln(2), ln(row_count / usual_rows)))")
    fit = fit_linear_regression(
        files_df.withColumn("growth", log_ratio), [], "growth", "wetness", "days"
    ).first()
    log_factor = F.lit(0)
    if fit:
        log_factor = (
            fit.intercept + fit.slope1 * F.col("wetness") + fit.slope2 * F.col("days")
        )
    return files_df.withColumn("expected_rows", F.col("usual_rows") * F.exp(log_factor))


def _robust_stddev(files_df: DataFrame, residual: Column) -> Column:
    """Estimate the standard deviation from the MAD, so outliers do not mask each other."""
    return (
        files_df.select(F.percentile_approx(F.abs(residual), 0.5)).scalar()
        * _MAD_TO_SIGMA
    )


def _volume_score(files_df: DataFrame) -> Column:
    residual = F.expr("ln(row_count / expected_rows)")
    return residual / F.sqrt(
        _robust_stddev(files_df, residual) ** 2 + 1 / F.col("expected_rows")
    )


def _share_score(files_df: DataFrame, metric: str) -> Column:
    """Return a share's robust z-score, using the arcsine transform to stabilise its variance."""
    arcsine_diff_sql = f"asin(sqrt({metric}_share)) - asin(sqrt(usual_{metric}))"
    residual = F.expr(f"2 * sqrt(row_count) * ({arcsine_diff_sql})")
    return residual / F.greatest(_robust_stddev(files_df, residual), F.lit(1.0))


def score_delivery_anomalies(
    bronze_df: DataFrame,
    weather_df: DataFrame,
    period_days: int = 7,
    threshold: float = 3.5,
) -> DataFrame:
    """Score each trip file on volume, lateness and bad values, and flag anomalies with ``reasons``.

    The expected volume is the series median, adjusted for a shared trend and for wet weather, so
    a rainy week is not mistaken for an incomplete delivery. A trip is late if it starts before the
    period, and bad if it has a null key or an unparseable value. Scores are robust z-scores that
    account for sampling noise in small files. Volume is flagged beyond ``threshold`` in either
    direction; the late and bad shares are flagged only above it.
    """
    summary_df = _summarize_files(bronze_df, period_days)
    wet_shares_df = _compute_wet_weather_shares(weather_df, period_days)
    baselines_df = _add_series_baselines(
        lookup_join(summary_df, wet_shares_df, [*TRIP_LOCATION_KEY, "delivery_date"])
    )
    files_df = _with_expected_rows(checkpoint(baselines_df))
    reasons = F.concat_ws(
        ",",
        F.when(F.abs("volume_score") > threshold, "volume"),
        F.when(F.col("late_score") > threshold, "lateness"),
        F.when(F.col("bad_score") > threshold, "bad_values"),
    )
    return (
        files_df.select(
            "meta_filename",
            "delivery_date",
            "row_count",
            "expected_rows",
            "late_share",
            "bad_share",
            _volume_score(files_df).alias("volume_score"),
            _share_score(files_df, "late").alias("late_score"),
            _share_score(files_df, "bad").alias("bad_score"),
        )
        .withColumn("reasons", reasons)
        .withColumn("abnormal", F.col("reasons") != "")
    )
