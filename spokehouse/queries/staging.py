"""Queries that cast, deduplicate and enrich trips and readings, and check raw data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.jobs.gold import quarantine_unstageable
from spokehouse.operators.profiling import profile_string_columns
from spokehouse.plans import mart, staging
from spokehouse.plans.feeds import TRIPS, WEATHER
from spokehouse.queries.export import Export, new_run


def select_added_columns(base_df: DataFrame, enriched_df: DataFrame) -> DataFrame:
    """Select the trip key and the columns of ``enriched_df`` that are not in ``base_df``."""
    return enriched_df.drop(
        *(name for name in base_df.columns if name not in staging.TRIP_KEY)
    )


def cast_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all bronze trips to typed columns; unparseable values become null."""
    return staging.cast_raw_trips(Export(spark, data_dir).table("bronze_trips"))


def stg_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current, typed trips deduplicated by bike and start time; quarantine rejected rows."""
    warehouse = Export(spark, data_dir).warehouse("trips_snapshot")
    quarantine_unstageable(warehouse, new_run(), TRIPS)
    return staging.staged_trips(warehouse.history(TRIPS).read())


def stg_trips_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive date, match window, duration, period, distance, location and rider columns per trip."""
    trips = Export(spark, data_dir).staged_trips()
    return select_added_columns(trips, mart.derived_trips(trips))


def int_trips_banded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged trip's duration, age and distance band."""
    trips = Export(spark, data_dir).derived_trips()
    return select_added_columns(trips, mart.with_trip_bands(trips))


def contiguous_distance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the reported distance bands compare with bands that leave no gaps."""
    return mart.compare_distance_bands(Export(spark, data_dir).derived_trips())


def stg_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current, typed readings deduplicated by timestamp; quarantine rows without one."""
    warehouse = Export(spark, data_dir).warehouse("weather_snapshot")
    quarantine_unstageable(warehouse, new_run(), WEATHER)
    return staging.stage_weather_history(warehouse.history(WEATHER).read())


def stg_weather_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage readings by city and time, flagging those dropped when deduplicating by time alone."""
    return staging.flag_time_key_collisions(
        Export(spark, data_dir).table("weather_snapshot")
    )


def validate_staging_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable and parseable values in current records for each typed column."""
    tables = map(Export(spark, data_dir).table, ("trips_snapshot", "weather_snapshot"))
    return staging.count_staging_failures(*tables)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column for null, empty and overlong values and approximate distinct count."""
    export = Export(spark, data_dir)
    trips_profile, weather_profile = (
        profile_string_columns(export.table(name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("bronze_trips", "weather_feed")
    )
    return trips_profile.unionByName(weather_profile)
