"""Streaming jobs for trip activity: departures, trip-weather pairs and per-bike watermarks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spokehouse.functions.times import hour_start, millis_between
from spokehouse.jobs.warehouse import Warehouse
from spokehouse.operators.cleaning import all_not_null
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.matching import interval_join
from spokehouse.plans import mart
from spokehouse.plans.staging import (
    TRIP_KEY,
    filter_valid_key_trips,
    cast_raw_trips,
    typed_weather,
)
from spokehouse.session import materialized
from spokehouse.sources.days import DateSet
from spokehouse.sources.tables import Table
from spokehouse.streaming.sinks import for_each_batch, exclude_existing_rows

_BIKE_WATERMARK_SCHEMA = "bike_id bigint, mark timestamp_ntz, row_count bigint, late_rows bigint, last_file string"


def hourly_departures(warehouse: Warehouse) -> Table:
    """Return the table maintained by :func:`count_departures`."""
    return warehouse.table("gold/hourly_departures", day=F.expr("date(hour_start)"))


def trip_weather_pairs(warehouse: Warehouse) -> Table:
    """Return the table maintained by :func:`pair_trips_with_weather`."""
    return warehouse.table("silver/trip_weather_pairs", day=F.expr("date(start_time)"))


def bike_marks(warehouse: Warehouse) -> Table:
    """Return the per-bike watermark table maintained by :func:`track_bike_marks`."""
    return warehouse.table("control/bike_marks", schema=_BIKE_WATERMARK_SCHEMA)


def count_departures(warehouse: Warehouse, trips: DataFrame) -> DataStreamWriter:
    """Count departures per station and hour, deduplicating redelivered trips.

    Each batch merges its new trips into the counts, then appends them to the deduplication state.
    The batch ID is committed with the counts, so a failure between the writes cannot double count.
    """
    state_table = warehouse.table(
        "streams/hourly_departures/seen", day=F.expr("date(start_time)")
    )
    trip_starts = (
        cast_raw_trips(trips)
        .select(*TRIP_KEY, "start_station_id")
        .filter(all_not_null(TRIP_KEY))
    )
    counts_table = hourly_departures(warehouse)
    keys = ["start_station_id", "hour_start"]

    def aggregate_departures(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(
            F.sum("departures").alias("departures"),
            F.max("last_start").alias("last_start"),
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with materialized(
            exclude_existing_rows(
                batch, state_table, DateSet.of(state_table.days_of(batch))
            )
        ) as new_trips:
            if batch_id > counts_table.version().notes.get("batch", -1):
                increments = new_trips.withColumn(
                    "hour_start", hour_start("start_time")
                ).selectExpr(*keys, "1L AS departures", "start_time AS last_start")
                counts_table.merge(
                    increments, keys, aggregate_departures, batch=batch_id
                )
            state_table.append(new_trips)

    return for_each_batch(warehouse, "hourly_departures", trip_starts, process_batch)


def pair_trips_with_weather(
    warehouse: Warehouse, trips: DataFrame, readings: DataFrame
) -> DataStreamWriter:
    """Join raw trips to raw readings by location and time tolerance, in either arrival order.

    Both streams run as one query, so a single checkpoint tracks the offsets of both. Only a batch's
    new events are joined, and both those events and the resulting pairs are appended.
    """
    state_table = warehouse.table(
        "streams/trip_weather_pairs/seen", day=F.expr("date(time)")
    )
    trip_events = mart.derived_trips(cast_raw_trips(trips)).selectExpr(
        "start_time", "bike_id", "true", *mart.TRIP_LOCATION_KEY
    )
    weather_events = mart.enrich_readings(typed_weather(readings)).selectExpr(
        "time_readable", "city_id", "false", *mart.CITY_LOCATION_KEY
    )
    events = (
        trip_events.union(weather_events)
        .toDF("time", "id", "is_trip", *mart.TRIP_LOCATION_KEY)
        .dropna()
    )
    pairs_table = trip_weather_pairs(warehouse)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        days = DateSet.of(state_table.days_of(batch))
        existing_events = (
            state_table.read(days) if state_table.exists() else batch.limit(0)
        )
        with (
            materialized(exclude_existing_rows(batch, state_table, days)) as new_events,
            materialized(
                _join_new_trip_reading_pairs(new_events, existing_events)
            ) as new_pairs,
        ):
            pairs_table.append(exclude_existing_rows(new_pairs, pairs_table, days))
            state_table.append(new_events)

    return for_each_batch(warehouse, "trip_weather_pairs", events, process_batch)


def _join_new_trip_reading_pairs(
    new_events: DataFrame, existing_events: DataFrame
) -> DataFrame:
    """Return the trip-reading pairs that include at least one new event, using a single join."""
    join_keys = [*mart.TRIP_LOCATION_KEY, "is_trip"]
    probe_events = new_events.selectExpr(
        *mart.TRIP_LOCATION_KEY,
        "NOT is_trip AS is_trip",
        "id AS new_id",
        "time AS new_time",
    )
    candidates = existing_events.unionByName(new_events.filter("is_trip"))
    matches = interval_join(
        candidates,
        probe_events,
        join_keys,
        "time",
        "new_time",
        mart.MATCH_TOLERANCE,
        "inner",
    )
    return matches.selectExpr(
        "IF(is_trip, id, new_id) AS bike_id",
        "IF(is_trip, time, new_time) AS start_time",
        "IF(is_trip, new_id, id) AS city_id",
        "IF(is_trip, new_time, time) AS time_readable",
    ).withColumn("offset_ms", millis_between("start_time", "time_readable"))


def track_bike_marks(warehouse: Warehouse, trips: DataFrame) -> DataStreamWriter:
    """Track each bike's high watermark (its latest start time) and count late-arriving rows.

    A row is late if it starts at or before the watermark from earlier files. Files must arrive in
    name order and must not span batches. Counting is not idempotent, so each commit records its
    batch ID and replayed batches are skipped.
    """
    watermark_table = bike_marks(warehouse)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        commit_metadata = watermark_table.version().notes
        if batch_id <= commit_metadata.get("batch", -1):
            return
        first_file, last_file = batch.agg(
            F.min("meta_filename"), F.max("meta_filename")
        ).first()
        last_processed_file = commit_metadata.get("last_file")
        if (
            None not in (first_file, last_processed_file)
            and first_file <= last_processed_file
        ):
            raise ValueError(
                f"{first_file} arrived after {last_processed_file}; files must come in name order."
            )
        updated_watermarks = _advance_watermarks(watermark_table.read(), batch)
        watermark_table.overwrite(
            updated_watermarks,
            batch=batch_id,
            last_file=last_processed_file if last_file is None else last_file,
        )

    trip_starts = filter_valid_key_trips(trips).select(*TRIP_KEY, "meta_filename")
    return for_each_batch(warehouse, "bike_marks", trip_starts, process_batch)


def _advance_watermarks(watermarks: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the watermarks and row counts updated with ``batch``.

    Trips are pre-aggregated, so the window processes only one row per bike and file.
    """
    rows = batch.selectExpr(
        "bike_id", "meta_filename AS last_file", "start_time AS mark"
    )
    bike_file_key = ["bike_id", "last_file"]
    prior_files_window = (
        Window.partitionBy("bike_id")
        .orderBy("last_file")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_watermarks = (
        rows.unionByName(watermarks.select(*rows.columns))
        .groupBy(*bike_file_key)
        .agg(F.max("mark").alias("mark"))
        .select(*bike_file_key, F.max("mark").over(prior_files_window).alias("passed"))
    )
    return (
        lookup_join(rows, prior_watermarks, bike_file_key)
        .selectExpr(
            *rows.columns, "1L AS row_count", "IF(mark <= passed, 1L, 0L) AS late_rows"
        )
        .unionByName(watermarks)
        .groupBy("bike_id")
        .agg(
            F.max("mark").alias("mark"),
            F.sum("row_count").alias("row_count"),
            F.sum("late_rows").alias("late_rows"),
            F.max("last_file").alias("last_file"),
        )
    )
