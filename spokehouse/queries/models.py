"""Queries for forecasting, classification, regression, clustering and anomaly detection."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spokehouse.models.deliveries import score_delivery_anomalies
from spokehouse.models.demand import forecast_demand
from spokehouse.models.riders import fit_duration_regression, score_customers
from spokehouse.models.station_clusters import cluster_by_arrivals
from spokehouse.queries.export import Export

TRAINING_CUTOFF = datetime(2019, 3, 18)


def forecast_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual daily trip counts per location for the holdout period."""
    weather_columns = ["weather_main", "temperature", "wind_speed"]
    trips, dim_weather = Export(spark, data_dir).for_matching(weather=weather_columns)
    return forecast_demand(trips, dim_weather, TRAINING_CUTOFF.date())


def predict_user_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each holdout or unlabelled trip was made by a casual customer."""
    return score_customers(Export(spark, data_dir).derived_trips(), TRAINING_CUTOFF)


def fit_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress trip duration (seconds) on distance (km) and temperature for each user type."""
    export = Export(spark, data_dir)
    return fit_duration_regression(
        export.derived_trips(), export.dim_weather(["temperature"])
    )


def cluster_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by their time-of-day arrival patterns."""
    return cluster_by_arrivals(
        Export(spark, data_dir).derived_trips(["end_station_id"])
    )


def detect_abnormal_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each trip file for anomalies in volume, lateness and invalid values."""
    export = Export(spark, data_dir)
    return score_delivery_anomalies(
        export.table("bronze_trips"), export.dim_weather(["weather_main"])
    )


def screen_partner_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each partner fleet file for anomalies against its own feed's baseline."""
    export = Export(spark, data_dir)
    return score_delivery_anomalies(
        export.table("partner_trips"), export.dim_weather(["weather_main"])
    )
