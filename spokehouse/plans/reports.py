"""The reporting model over the trip fact table, and the dashboard queries."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import cache

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.names import text_literal
from spokehouse.operators.measures import (
    Dimension,
    Filters,
    StarModel,
    apply_filters,
    sort_result,
)
from spokehouse.plans import mart
from spokehouse.plans.calendar import Calendar
from spokehouse.plans.feeds import TRIP_COLUMNS
from spokehouse.plans.staging import END_POINT, START_POINT, staged_trips
from spokehouse.sources.days import DateSet

MOON_DISTANCE_KM = 384_400

MEASURES = {
    "total_trips": "trip_count",
    "total_distance_km": "trip_distance_sum_km",
    "moon_round_trips": f"CAST(trip_distance_sum_km / {2 * MOON_DISTANCE_KM} AS BIGINT)",
}
MONTH = ("year", "quarter", "month", "month_name")
CALENDAR_ATTRIBUTES = (*MONTH, "date")
WEATHER_ATTRIBUTES = (
    "weather_main",
    "weather_detail",
    "temperature_celsius",
    "temperature_kelvin",
    "humidity",
    "pressure",
    "wind_speed",
    "wind_deg",
    "date_readable",
    "time_readable",
    "country",
    "city_id",
    "city_name",
    "city_findname",
    "city_latitude",
    "city_longitude",
    "city_location",
    *mart.CITY_LOCATION_KEY,
    "scd_valid_from",
    "scd_valid_to",
    "scd_current_flag",
)
ATTRIBUTES = (*mart.FACT_GRAIN, *CALENDAR_ATTRIBUTES, *WEATHER_ATTRIBUTES)
DRILL_LEVELS = {
    "total": (),
    "year": MONTH[:1],
    "quarter": MONTH[:2],
    "month": MONTH[:3],
}
CHARTS = {
    "age_range": mart.AGE_BANDS,
    "trip_duration_min_range": mart.DURATION_BANDS,
    "period_of_day": mart.PERIODS_OF_DAY,
    "trip_distance_range": mart.DISTANCE_BANDS,
}

_DATE_KEY = "dim_date_id_trip"

# The raw non-key trip columns that each fact column is derived from.
_SOURCE_COLUMNS_BY_FACT_COLUMN = {
    "dim_date_id_trip": (),
    "scd_dim_weather_id": START_POINT,
    "trip_duration_min_range": ("tripduration",),
    "period_of_day": (),
    "trip_distance_range": (*START_POINT, *END_POINT),
    "user_type": ("usertype",),
    "age_range": ("birth_year",),
    "gender": ("gender",),
    "trip_count": (),
    "trip_distance_sum_km": (*START_POINT, *END_POINT),
}


def _deduplicate_weather_dimension(dimension: DataFrame) -> DataFrame:
    """Keep the earliest row per weather ID. A city's readings in the same second share an ID."""
    earliest_values = (
        F.expr(f"min_by({name}, time_readable) AS {name}")
        for name in WEATHER_ATTRIBUTES
    )
    return dimension.groupBy("scd_dim_weather_id").agg(*earliest_values)


def build_star_model(
    read_fact: Callable[[Collection[str], DateSet | None], DataFrame],
    read_dates: Callable[[], DataFrame],
    read_weather: Callable[[DateSet | None], DataFrame],
) -> StarModel:
    """Build the star model over a fact table and weather dimension that support date pruning.

    Calendar filters are first resolved to a set of dates. A trip only matches a reading from the
    same day, so those dates prune both tables.
    """

    def read_date_dimension() -> DataFrame:
        return read_dates().withColumnRenamed("dim_date_id", _DATE_KEY)

    def resolve_dates(filters: Filters) -> DateSet | None:
        date_filters = {
            name: filters[name]
            for name in filters.keys() & {_DATE_KEY, *CALENDAR_ATTRIBUTES}
        }
        if all(None in values for values in date_filters.values()):
            return None
        return DateSet.of(
            day
            for (day,) in apply_filters(read_date_dimension(), date_filters)
            .select("date")
            .collect()
        )

    dimensions = [
        Dimension(_DATE_KEY, CALENDAR_ATTRIBUTES, lambda _: read_date_dimension()),
        Dimension(
            "scd_dim_weather_id",
            WEATHER_ATTRIBUTES,
            lambda days: _deduplicate_weather_dimension(read_weather(days)),
        ),
    ]
    return StarModel(
        read_fact,
        resolve_dates,
        dimensions,
        ["trip_count", "trip_distance_sum_km"],
        MEASURES,
    )


def build_gold_model(
    fact: DataFrame, dates: DataFrame, weather: DataFrame
) -> StarModel:
    """Build the star model over the given gold tables."""
    return build_star_model(
        lambda columns, days: fact, lambda: dates, lambda days: weather
    )


def build_live_model(
    trip_history: DataFrame,
    build_weather: Callable[[], DataFrame],
    calendar: Calendar = Calendar(),
) -> StarModel:
    """Build the star model directly over the trip history, matching the results of a full gold load.

    Each trip is its own fact row. ``build_weather`` builds the weather dimension, and is only called
    if a query references weather.
    """
    build_weather = cache(build_weather)

    def read_weather(days: DateSet | None) -> DataFrame:
        return (
            build_weather().filter(days.hold("date_readable"))
            if days
            else build_weather()
        )

    def read_fact(columns: Collection[str], days: DateSet | None) -> DataFrame:
        required_columns = {
            raw_col
            for name in columns
            for raw_col in _SOURCE_COLUMNS_BY_FACT_COLUMN.get(name, TRIP_COLUMNS)
        }
        trips = mart.build_fact_details(
            staged_trips(trip_history, required_columns, days), calendar
        )
        if "scd_dim_weather_id" in columns:
            trips = mart.match_trips_to_readings(trips, read_weather(days))
        measure_exprs = (
            "1L AS trip_count",
            "trip_distance_meters / 1000 AS trip_distance_sum_km",
        )
        return trips.selectExpr("*", *measure_exprs).selectExpr(*columns)

    return build_star_model(
        read_fact, lambda: calendar.rows(trip_history.sparkSession), read_weather
    )


def compute_kpis(model: StarModel, filters: Filters | None = None) -> DataFrame:
    """Return all measures in a single row."""
    return model.query(list(MEASURES), filters=filters)


def compute_monthly_trend(
    model: StarModel, filters: Filters | None = None
) -> DataFrame:
    """Count trips per month in chronological order. Trips outside the calendar sort first."""
    return sort_result(model.query(["total_trips"], MONTH, filters), "year", "month")


def compute_drilldown(model: StarModel, filters: Filters | None = None) -> DataFrame:
    """Compute all measures at each ``drill_level`` of the date hierarchy."""
    levels = model.query_sets(list(MEASURES), DRILL_LEVELS, filters)
    return levels.withColumnRenamed("grouping", "drill_level")


def compute_breakdown(
    model: StarModel,
    attribute: str,
    filters: Filters | None = None,
    *,
    by_label: bool = False,
) -> DataFrame:
    """Count trips per value of ``attribute``, sorted by descending count or by label if ``by_label``."""
    sort_columns = [attribute] if by_label else [F.desc("total_trips"), attribute]
    return sort_result(
        model.query(["total_trips"], [attribute], filters), *sort_columns
    )


def compute_month_slicer(model: StarModel, dates: DataFrame) -> DataFrame:
    """Return every calendar month in order, with the measures for that month."""
    months = sort_result(dates.select(*MONTH).distinct(), "year", "month")
    monthly_measures = model.query(list(MEASURES), MONTH)
    return months.join(monthly_measures, list(MONTH), "left")


def compute_cube(
    model: StarModel, attributes: list[str], filters: Filters | None = None
) -> DataFrame:
    """Compute all measures for every subset of ``attributes``, identified by ``grouped_by``."""
    subsets = [[]]
    for attribute in attributes:
        subsets += [[*subset, attribute] for subset in subsets]
    grouping_sets = {",".join(subset): subset for subset in subsets}
    cube = model.query_sets(list(MEASURES), grouping_sets, filters)
    return cube.withColumnRenamed("grouping", "grouped_by")


def compute_cross_filter(model: StarModel, filter_column: str) -> DataFrame:
    """Compute the selected and total trips in every chart bar for each value of ``filter_column``.

    The bars are a fixed list, so each is computed as a conditional sum. This fills in zero counts
    without joining filter values to bars.
    """
    bars_sql = ", ".join(
        f"struct('{chart}' AS chart, {label} AS label,"
        f" sum(IF({chart} = {label}, total_trips, 0)) AS selected_trips)"
        for chart, bands in CHARTS.items()
        for label in map(text_literal, bands.labels)
    )
    return (
        model.query(["total_trips"], list(dict.fromkeys([filter_column, *CHARTS])))
        .groupBy(filter_column)
        .agg(F.expr(f"array({bars_sql}) AS bars"))
        .selectExpr(filter_column, "inline(bars)")
        .withColumn(
            "all_trips",
            F.sum("selected_trips").over(Window.partitionBy("chart", "label")),
        )
        .filter("all_trips > 0")
    )
