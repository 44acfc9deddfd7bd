"""Weather coverage of trips and ridership metrics by weather condition.

Functions operate on derived trips and the weather dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.times import hour_start, minute_diff, add_duration
from spokehouse.operators.cleaning import all_not_null
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.matching import interval_join
from spokehouse.operators.sieve import split_by_candidate_keys
from spokehouse.plans.mart import (
    CITY_LOCATION_KEY,
    MATCH_TOLERANCE,
    TRIP_LOCATION_KEY,
    match_trips_to_readings,
    select_readings_by_location,
)
from spokehouse.plans.staging import ROUTE

_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def join_candidate_readings(
    trips: DataFrame, dim_weather: DataFrame, how: str = "left"
) -> DataFrame:
    """Join trips to all readings within the match tolerance; ``anti`` returns unmatched trips."""
    readings = select_readings_by_location(dim_weather, ["scd_dim_weather_id"])
    joined = interval_join(
        trips,
        readings,
        TRIP_LOCATION_KEY,
        "start_time",
        "time_readable",
        MATCH_TOLERANCE,
        how,
    )
    if how == "anti":
        return joined
    return joined.withColumn("minute_diff", minute_diff("start_time", "time_readable"))


def find_changed_locations(old_dim: DataFrame, new_dim: DataFrame) -> DataFrame:
    """Return each location and ``start_date`` whose readings differ between dimension versions."""
    old_readings, new_readings = (
        select_readings_by_location(
            dim_weather, ["scd_dim_weather_id", f"{side} AS side"]
        )
        for side, dim_weather in enumerate((old_dim, new_dim))
    )
    return (
        old_readings.union(new_readings)
        .groupBy(*TRIP_LOCATION_KEY, "time_readable", "scd_dim_weather_id")
        .agg(F.expr("min(side) = max(side) AS one_sided"))
        .filter("one_sided")
        .selectExpr(*TRIP_LOCATION_KEY, "date(time_readable) AS start_date")
        .distinct()
    )


def find_changed_matches(
    trips: DataFrame,
    old_dim: DataFrame,
    new_dim: DataFrame,
    changed_locations: DataFrame | None = None,
) -> DataFrame:
    """Return trips whose ``old_weather_id`` and ``new_weather_id`` differ across dimension versions.

    Pass the materialized result of :func:`find_changed_locations` as ``changed_locations`` to skip
    matching unaffected trips and readings.
    """
    if changed_locations is not None:
        cities = changed_locations.toDF(*CITY_LOCATION_KEY, "date_readable")
        trips, _ = split_by_candidate_keys(
            trips, changed_locations, changed_locations.columns
        )
        old_dim, new_dim = (
            split_by_candidate_keys(df, cities, cities.columns)[0]
            for df in (old_dim, new_dim)
        )
    for id_column, dim_weather in (
        ("old_weather_id", old_dim),
        ("new_weather_id", new_dim),
    ):
        trips = (
            match_trips_to_readings(trips, dim_weather)
            .withColumnRenamed("scd_dim_weather_id", id_column)
            .drop("match_kind", "time_readable")
        )
    return trips.filter("NOT old_weather_id <=> new_weather_id")


def compute_match_coverage(trips: DataFrame, dim_weather: DataFrame) -> DataFrame:
    """Count readings, and trips by match kind, for each location and date that has trips."""
    location_date_key = [*TRIP_LOCATION_KEY, "start_date"]
    reading_counts = (
        select_readings_by_location(dim_weather, ["date_readable AS start_date"])
        .groupBy(*location_date_key)
        .agg(F.count("*").alias("readings"))
    )
    match_kinds = {
        "window_trips": "window",
        "day_trips": "day",
        "unmatched_trips": "none",
    }
    return (
        match_trips_to_readings(trips, dim_weather)
        .groupBy(*location_date_key)
        .agg(
            *(
                F.count_if(F.col("match_kind") == kind).alias(name)
                for name, kind in match_kinds.items()
            )
        )
        .join(reading_counts, location_date_key, "left")
        .select(
            *location_date_key,
            F.expr("coalesce(readings, 0) AS readings"),
            *match_kinds,
        )
    )


def find_outages(trips: DataFrame, dim_weather: DataFrame) -> DataFrame:
    """Find each location's reading gaps beyond the match tolerance and count the uncovered trips.

    A gap is longer than an hour, so only each hour's first and last reading can bound one. Each
    location's window partition therefore holds one row per hour, regardless of the reporting rate.
    """
    hourly_bounds = (
        select_readings_by_location(dim_weather, [])
        .filter(all_not_null(TRIP_LOCATION_KEY))
        .groupBy(*TRIP_LOCATION_KEY, hour_start("time_readable"))
        .agg(
            F.min("time_readable").alias("gap_end"),
            F.max("time_readable").alias("last_reading"),
        )
    )
    location_window = Window.partitionBy(*TRIP_LOCATION_KEY).orderBy("gap_end")
    gaps = (
        hourly_bounds.withColumn(
            "gap_start", F.lag("last_reading").over(location_window)
        )
        .select(
            *TRIP_LOCATION_KEY,
            "gap_start",
            "gap_end",
            add_duration("gap_start", MATCH_TOLERANCE).alias("covered_until"),
            add_duration("gap_end", -MATCH_TOLERANCE).alias("covered_from"),
        )
        .filter("covered_until < covered_from")
    )
    gap_days = gaps.withColumn(
        "start_date",
        F.expr("explode(sequence(date(covered_until), date(covered_from)))"),
    )
    in_gap = "start_time > covered_until AND start_time < covered_from"
    gap_key = [*TRIP_LOCATION_KEY, "gap_start"]
    uncovered_trips = lookup_join(
        trips, gap_days, [*TRIP_LOCATION_KEY, "start_date"], "inner", condition=in_gap
    )
    return (
        gaps.join(uncovered_trips.groupBy(*gap_key).count(), gap_key, "left")
        .selectExpr(*gap_key, "gap_end", "coalesce(`count`, 0) AS uncovered_trips")
        .withColumnsRenamed(dict(zip(TRIP_LOCATION_KEY, CITY_LOCATION_KEY)))
    )


def compute_demand_by_condition(trips: DataFrame, dim_weather: DataFrame) -> DataFrame:
    """Compute trips per observed hour for each weather condition and trip start location.

    An hour's condition comes from its first reading. Trips in hours with no reading are excluded.
    """
    location_hour_key = [*TRIP_LOCATION_KEY, "hour"]
    hourly_trips = (
        trips.withColumn("hour", hour_start("start_time"))
        .groupBy(*location_hour_key)
        .count()
    )
    hourly_weather = (
        select_readings_by_location(dim_weather, ["weather_main"])
        .withColumn("hour", hour_start("time_readable"))
        .groupBy(*location_hour_key)
        .agg(F.min_by("weather_main", "time_readable").alias("weather_main"))
        .withColumn("observed", F.lit(True))
    )
    return (
        hourly_weather.join(hourly_trips, location_hour_key, "full")
        .groupBy(*TRIP_LOCATION_KEY, "observed", "weather_main")
        .agg(
            F.expr("count(*) AS observed_hours"),
            F.expr("coalesce(sum(`count`), 0) AS trips"),
        )
        .withColumn(
            "place_trips", F.sum("trips").over(Window.partitionBy(*TRIP_LOCATION_KEY))
        )
        .filter(
            all_not_null(TRIP_LOCATION_KEY) & F.expr("observed AND place_trips > 0")
        )
        .withColumnsRenamed(dict(zip(TRIP_LOCATION_KEY, ("lat_bucket", "lon_bucket"))))
        .selectExpr(
            "* EXCEPT (observed, place_trips)",
            "trips / observed_hours AS trips_per_hour",
        )
    )


def find_top_routes(
    trips: DataFrame, dim_weather: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` routes by trip count for each weather condition.

    Spark keeps only each task's top routes per condition before the ranking shuffle.
    """
    rank_window = Window.partitionBy("weather_main").orderBy(F.desc("trips"), *ROUTE)
    return (
        match_trips_to_readings(trips, dim_weather, ["weather_main"])
        .filter(all_not_null(ROUTE))
        .groupBy("weather_main", *ROUTE)
        .agg(
            F.count("*").alias("trips"),
            F.avg("trip_duration_seconds").alias("mean_duration_seconds"),
        )
        .withColumn("route_rank", F.row_number().over(rank_window))
        .filter(F.col("route_rank") <= top_n)
        .select("weather_main", "route_rank", *ROUTE, "trips", "mean_duration_seconds")
    )


def compute_duration_quantiles(
    trips: DataFrame, dim_weather: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate p50/p90/p99 durations per condition and user type, within ``1 / accuracy`` in rank."""
    quantiles = F.percentile_approx(
        "trip_duration_seconds", list(_QUANTILES.values()), accuracy
    )
    return (
        match_trips_to_readings(
            trips.filter("trip_duration_seconds IS NOT NULL"),
            dim_weather,
            ["weather_main"],
        )
        .groupBy("weather_main", "user_type")
        .agg(F.count("*").alias("trips"), quantiles.alias("quantiles"))
        .withColumns(
            {name: F.col("quantiles")[index] for index, name in enumerate(_QUANTILES)}
        )
        .drop("quantiles")
    )
