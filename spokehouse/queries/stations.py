"""Station, route and bike fleet queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokehouse.plans import stations
from spokehouse.plans.staging import (
    ROUTE,
    START_POINT,
    filter_valid_key_trips,
    cast_raw_trips,
)
from spokehouse.queries.export import Export

MIN_ROUTE_SHARE = 0.0003


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of each station's name and coordinates from its departures."""
    station_columns = ["start_station_id", "start_station_name", *START_POINT]
    return stations.build_station_versions(
        Export(spark, data_dir).staged_trips(station_columns)
    )


def station_daily_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute departures, arrivals and net bike inflow per station and day."""
    return stations.compute_daily_flow(
        Export(spark, data_dir).staged_trips(["stoptime", *ROUTE])
    )


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips not starting at the bike's last stop, indicating rebalancing or a missing trip."""
    return stations.find_relocations(
        Export(spark, data_dir).staged_trips(["stoptime", *ROUTE])
    )


def station_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the station graph, using trips as edges."""
    return stations.find_station_networks(Export(spark, data_dir).staged_trips(ROUTE))


def station_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the long-run probability of a bike being at each station."""
    return stations.compute_flow_rank(Export(spark, data_dir).staged_trips(ROUTE))


def approx_active_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active bikes per day, per month and overall."""
    return stations.active_bikes(
        filter_valid_key_trips(Export(spark, data_dir).table("bronze_trips"))
    )


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent routes, using ``MIN_ROUTE_SHARE`` of all bronze rows as the threshold."""
    trips = cast_raw_trips(Export(spark, data_dir).table("bronze_trips"))
    return stations.find_frequent_routes(trips, MIN_ROUTE_SHARE)
