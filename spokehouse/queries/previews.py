"""Individual load steps as standalone queries. They write no tables, so they also serve as dry runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.parsing import read_time
from spokehouse.functions.times import minute_diff
from spokehouse.jobs.gold import FACT_TRIPS_WATERMARK, get_pending_trips
from spokehouse.operators import history, merging, watermarks
from spokehouse.plans import lineage, mart, staging
from spokehouse.plans.calendar import Calendar
from spokehouse.plans.feeds import TRIPS, WEATHER
from spokehouse.plans.weather import join_candidate_readings
from spokehouse.queries.export import RUN_TIME, Export
from spokehouse.queries.history import OVERLAPPING_WINDOW


def extract_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze trips that start within a 30-day window, including duplicates."""
    return OVERLAPPING_WINDOW.select(Export(spark, data_dir).table("bronze_trips"))


def split_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each trip version relative to the extract window; only those inside can be replaced."""
    return OVERLAPPING_WINDOW.with_side(Export(spark, data_dir).table("trips_snapshot"))


def scd2_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current SCD2 trip versions, without casting their string columns."""
    return history.current_versions(Export(spark, data_dir).table("trips_snapshot"))


def detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each reading time as new, changed, unchanged or missing, and list changed columns."""
    tables = map(Export(spark, data_dir).table, ("weather_feed", "weather_snapshot"))
    return lineage.preview_snapshot(WEATHER, *tables)


def scd2_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the SCD2 trip history after a full bronze snapshot, retaining trips deleted at source."""
    export = Export(spark, data_dir)
    source = TRIPS.latest(export.table("bronze_trips"), sieve=True)
    return history.update_history(
        export.table("trips_snapshot"), source, TRIPS.keys, RUN_TIME
    )


def high_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest parseable timestamp in each bronze and history table, to show history lag."""
    export = Export(spark, data_dir)

    def get_table_watermark(table: str, column: str) -> DataFrame:
        watermark = F.max(read_time(column)).alias("high_watermark")
        return export.table(table).agg(F.lit(table).alias("table_name"), watermark)

    return (
        get_table_watermark("bronze_trips", TRIPS.time_column)
        .unionByName(get_table_watermark("trips_snapshot", TRIPS.time_column))
        .unionByName(get_table_watermark("weather_feed", WEATHER.time_column))
        .unionByName(get_table_watermark("weather_snapshot", WEATHER.time_column))
    )


def cast_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all weather feed rows to typed columns; unparseable values become null."""
    return staging.typed_weather(Export(spark, data_dir).table("weather_feed"))


def int_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich staged readings with date, detail text, Celsius, coordinate buckets and export time."""
    readings = Export(spark, data_dir).table("weather_snapshot")
    return mart.enrich_readings_with_lineage(staging.stage_weather_history(readings))


def conditional_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the weather dimension after merging all bronze readings, ignoring the watermark."""
    export = Export(spark, data_dir)
    source = mart.weather_dimension(
        staging.stage_bronze_weather(export.table("weather_feed"))
    )
    return merging.conditional_merge(
        export.dim_weather(),
        source,
        mart.DIMENSION_KEY,
        mart.MERGE_COMPARE_COLUMNS,
        mart.MERGE_UPDATE_COLUMNS,
    )


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, extending its range so every trip in the history has a date key."""
    days = (
        Export(spark, data_dir).table("trips_snapshot").select(TRIPS.day.alias("day"))
    )
    min_date, max_date = days.agg(F.min("day"), F.max("day")).first()
    date_bounds = [
        day for day in (min_date, max_date, Calendar.first, Calendar.last) if day
    ]
    return Calendar(min(date_bounds), max(date_bounds)).rows(spark)


def unmatched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with no weather reading within 31 minutes."""
    unmatched = join_candidate_readings(
        *Export(spark, data_dir).for_matching(), how="anti"
    )
    return unmatched.select("bike_id", "start_time", *mart.TRIP_LOCATION_KEY)


def same_day_fallback_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unmatched trip's same-day fallback reading, if any, and its offset in minutes."""
    matched = mart.match_trips_to_readings(*Export(spark, data_dir).for_matching())
    offset_minutes = minute_diff("start_time", "time_readable").alias("minute_diff")
    fallbacks = matched.filter("match_kind != 'window'")
    return fallbacks.select(
        "bike_id", "start_time", "scd_dim_weather_id", offset_minutes
    )


def fact_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trip fact table directly from the history tables."""
    export = Export(spark, data_dir)
    return mart.build_trip_fact(
        export.staged_trips(), export.dim_weather(needed=()), Calendar()
    )


def after_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged trips that start after the fact table's watermark."""
    export = Export(spark, data_dir)
    watermark = export.warehouse("meta_control_watermark").mark(FACT_TRIPS_WATERMARK)
    return watermarks.filter_after_watermark(
        export.staged_trips(), "start_time", watermark
    )


def distinct_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date keys of the partitions that the next fact load will overwrite."""
    warehouse = Export(spark, data_dir).warehouse(
        "trips_snapshot", "meta_control_watermark"
    )
    pending_days = get_pending_trips(warehouse).selectExpr(
        "date(start_time) AS start_date"
    )
    return (
        mart.with_trip_date_key(pending_days, Calendar())
        .select("dim_date_id_trip")
        .distinct()
    )


def affected_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows that the next load will write to the affected partitions."""
    export = Export(spark, data_dir)
    calendar = Calendar()
    warehouse = export.warehouse("trips_snapshot", "meta_control_watermark")
    pending_days = warehouse.history(TRIPS).days_of(get_pending_trips(warehouse))
    affected_days = calendar.event_days(calendar.key_days(pending_days))
    trips = staging.staged_trips(export.table("trips_snapshot"), days=affected_days)
    readings = export.dim_weather(needed=()).filter(affected_days.hold("date_readable"))
    return mart.build_trip_fact(trips, readings, calendar)
