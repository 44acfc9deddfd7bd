"""Station, route and bike fleet analytics derived from typed trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.times import date_key, millis_between, month_key
from spokehouse.operators.cleaning import all_not_null
from spokehouse.operators.graph import connected_components, page_rank
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.sequences import group_consecutive_runs, with_previous_row
from spokehouse.operators.statistics import SKETCH_BITS, find_frequent_values
from spokehouse.plans.staging import ROUTE


def _build_route_edges(trips: DataFrame) -> DataFrame:
    return trips.select(*ROUTE).toDF("src", "dst")


def build_station_versions(trips: DataFrame) -> DataFrame:
    """Build an SCD Type 2 station dimension from departures, tracking name and coordinate changes."""
    tracked_columns = ["station_name", "latitude", "longitude"]
    departures = trips.selectExpr(
        "start_station_id AS station_id",
        "start_station_name AS station_name",
        "start_station_latitude AS latitude",
        "start_station_longitude AS longitude",
        "start_time",
        "bike_id",
    ).filter(all_not_null(["station_id", *tracked_columns]))
    column_renames = {
        "run_no": "version_no",
        "run_start": "valid_from",
        "run_end": "valid_to",
        "run_rows": "trips",
    }
    runs = group_consecutive_runs(
        departures, ["station_id"], ["start_time", "bike_id"], tracked_columns
    )
    return runs.withColumnsRenamed(column_renames)


def compute_daily_flow(trips: DataFrame) -> DataFrame:
    """Compute departures, arrivals, and net and cumulative bike inflow per station and day."""
    movements = trips.selectExpr(
        """inline(array(
            struct(start_station_id AS station_id, date(start_time) AS flow_date, -1 AS gain),
            struct(end_station_id AS station_id, date(stop_time) AS flow_date, 1 AS gain)))"""
    )
    station_window = Window.partitionBy("station_id").orderBy("flow_date")
    return (
        movements.filter(all_not_null(["station_id", "flow_date"]))
        .groupBy("station_id", "flow_date")
        .agg(
            F.expr("count_if(gain < 0) AS departures"),
            F.expr("count_if(gain > 0) AS arrivals"),
            F.expr("sum(gain) AS net_gain"),
        )
        .withColumn("running_gain", F.sum("net_gain").over(station_window))
    )


def find_relocations(trips: DataFrame) -> DataFrame:
    """Find trips whose start station differs from the end station of the bike's previous trip."""
    bike_trips = trips.select("bike_id", "start_time", "stop_time", *ROUTE)
    return (
        with_previous_row(
            bike_trips, ["bike_id"], "start_time", ["end_station_id", "stop_time"]
        )
        .selectExpr(
            "bike_id",
            "start_time",
            "previous.end_station_id AS from_station_id",
            "start_station_id AS to_station_id",
            "previous.stop_time AS previous_stop_time",
        )
        .filter("from_station_id != to_station_id")
        .withColumn("idle_ms", millis_between("previous_stop_time", "start_time"))
    )


def find_station_networks(trips: DataFrame) -> DataFrame:
    """Return each station's connected component, identified by its lowest station ID, and its size."""
    components = connected_components(_build_route_edges(trips)).toDF(
        "station_id", "network_id"
    )
    component_sizes = components.groupBy("network_id").agg(
        F.count("*").alias("network_stations")
    )
    return lookup_join(components, component_sizes, ["network_id"])


def compute_flow_rank(trips: DataFrame) -> DataFrame:
    """Estimate each station's long-run share of bikes using PageRank over the observed trips."""
    return page_rank(_build_route_edges(trips)).withColumnRenamed("node", "station_id")


def find_frequent_routes(trips: DataFrame, min_share: float) -> DataFrame:
    """Find routes that account for at least ``min_share`` of the rows with both station IDs."""
    routes = find_frequent_values(trips.filter(all_not_null(ROUTE)), ROUTE, min_share)
    return routes.withColumnRenamed("count", "estimated_rows")


def active_bikes(trips: DataFrame) -> DataFrame:
    """Compute exact row counts and approximate distinct bikes per day, per month and overall.

    Trips are scanned once into daily HyperLogLog sketches, which are merged for the longer periods.
    """
    daily_sketches = trips.groupBy(F.expr("date(start_time) AS day")).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("bike_id", SKETCH_BITS).alias("bikes"),
    )
    period_sketches = daily_sketches.withColumns(
        {"day": date_key("day"), "month": month_key("day")}
    ).selectExpr(
        "stack(3, 'day', day, 'month', month, 'all', 'all') AS (grain, period)",
        "row_count",
        "bikes",
    )
    total_placeholder = trips.sparkSession.sql(
        "SELECT 'all' AS grain, 'all' AS period, 0L AS row_count"
    )
    return (
        period_sketches.unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("grain", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("bikes", True)).alias("active_bikes"),
        )
    )
