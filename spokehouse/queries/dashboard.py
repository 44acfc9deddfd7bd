"""Queries for the dashboard's KPIs and charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators.measures import with_percent_of_total
from spokehouse.plans import mart, reports
from spokehouse.plans.calendar import Calendar
from spokehouse.queries.export import Export

WET_FIRST_QUARTER = {
    "year": [2019],
    "quarter": [1],
    "weather_main": ["Rain", "Drizzle", "Snow"],
}


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fact row to its calendar month and weather attributes."""
    export = Export(spark, data_dir)
    calendar = Calendar()
    raw_columns = ["city_name", "weather_description", "weather_main", "temperature"]
    dim_weather = export.dim_weather(raw_columns)
    fact = mart.build_trip_fact(export.staged_trips(), dim_weather, calendar)
    weather_attributes = [
        "weather_main",
        "weather_detail",
        "temperature_celsius",
        "city_name",
    ]
    model = reports.build_gold_model(fact, calendar.rows(spark), dim_weather)
    return model.join([*reports.MONTH, *weather_attributes])


def kpi_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total trips, total kilometres and the equivalent number of round trips to the moon."""
    return reports.compute_kpis(Export(spark, data_dir).model())


def trips_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per month, in chronological order."""
    return reports.compute_monthly_trend(Export(spark, data_dir).model())


def trips_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the three measures by year, quarter and month, with a grand total."""
    return reports.compute_drilldown(Export(spark, data_dir).model())


def trips_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per weather condition, sorted by descending count."""
    return reports.compute_breakdown(Export(spark, data_dir).model(), "weather_main")


def trips_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per age range, sorted by label."""
    return reports.compute_breakdown(
        Export(spark, data_dir).model(), "age_range", by_label=True
    )


def trips_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per duration band, largest first."""
    return reports.compute_breakdown(
        Export(spark, data_dir).model(), "trip_duration_min_range"
    )


def trips_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts and percentages per period of day, sorted by descending count."""
    periods = reports.compute_breakdown(
        Export(spark, data_dir).model(), "period_of_day"
    )
    return with_percent_of_total(periods, "total_trips").selectExpr(
        "* EXCEPT (sort_order)", "sort_order"
    )


def trips_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per distance band, in label order."""
    return reports.compute_breakdown(
        Export(spark, data_dir).model(), "trip_distance_range", by_label=True
    )


def calendar_slicer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every month in the date slicer with its measures."""
    return reports.compute_month_slicer(
        Export(spark, data_dir).model(), Calendar().rows(spark)
    )


def measure_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three measures by user type and gender for wet weather in Q1 2019."""
    model = Export(spark, data_dir).model()
    return model.query(
        list(reports.MEASURES), ["user_type", "gender"], WET_FIRST_QUARTER
    )


def dashboard_cross_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four attribute charts' highlights when cross-filtered by weather condition."""
    return reports.compute_cross_filter(Export(spark, data_dir).model(), "weather_main")


def measure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of the three measures over weather, user type, age range and gender."""
    attributes = ["weather_main", "user_type", "age_range", "gender"]
    return reports.compute_cube(Export(spark, data_dir).model(), attributes)
