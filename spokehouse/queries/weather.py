"""Queries that match trips to weather readings and analyze ridership by weather condition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokehouse.functions.times import millis_between
from spokehouse.plans import mart, weather
from spokehouse.plans.calendar import Calendar
from spokehouse.plans.staging import ROUTE
from spokehouse.queries.export import Export


def int_trips_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's date key and first reading within 31 minutes, or else the first that day."""
    return mart.with_dimension_keys(
        *Export(spark, data_dir).for_matching(), Calendar()
    ).select(
        "bike_id",
        "start_time",
        "dim_date_id_trip",
        "match_kind",
        "scd_dim_weather_id",
        "time_readable",
        "trip_weather_time_diff",
    )


def nearest_weather_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each trip to the reading nearest in time for the same location and day."""
    trips, dim_weather = Export(spark, data_dir).for_matching(weather=["weather_main"])
    return mart.match_trips_to_readings(
        trips, dim_weather, ["weather_main"], pick="nearest"
    ).select(
        "bike_id",
        "start_time",
        "match_kind",
        "scd_dim_weather_id",
        "time_readable",
        "weather_main",
        millis_between("start_time", "time_readable").alias("offset_ms"),
    )


def weather_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join trips to all readings within 31 minutes; unmatched trips get null weather columns."""
    return weather.join_candidate_readings(
        *Export(spark, data_dir).for_matching()
    ).select(
        "bike_id", "start_time", "time_readable", "scd_dim_weather_id", "minute_diff"
    )


def weather_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips with an in-window match, a same-day fallback or no match per location and day."""
    return weather.compute_match_coverage(*Export(spark, data_dir).for_matching())


def weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages in each location's readings and the trips left without an in-window match."""
    return weather.find_outages(*Export(spark, data_dir).for_matching())


def demand_per_weather_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trips per hour of each weather condition, so rare and common ones are comparable."""
    trips, dim_weather = Export(spark, data_dir).for_matching(weather=["weather_main"])
    return weather.compute_demand_by_condition(trips, dim_weather)


def top_routes_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by trip count for each weather condition."""
    return weather.find_top_routes(
        *Export(spark, data_dir).for_matching(ROUTE, ["weather_main"])
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of trip duration per weather condition and user type."""
    export = Export(spark, data_dir)
    trips, dim_weather = export.for_matching(
        ["tripduration", "usertype"], ["weather_main"]
    )
    return weather.compute_duration_quantiles(trips, dim_weather)
