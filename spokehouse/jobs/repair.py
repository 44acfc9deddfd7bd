"""Backfill late-arriving data that the extract windows and watermarks have already passed.

Repairs never advance an extract window or watermark. Each repair records its baseline table
version in the fact table's metadata and clears it as part of the rebuild, so an interrupted
repair is completed by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.jobs.gold import (
    read_bronze_weather,
    build_fact_rows,
    merge_readings,
    rebuild_fact_days,
)
from spokehouse.jobs.runs import Run
from spokehouse.jobs.snapshot import latest_time, snapshot_feed
from spokehouse.jobs.warehouse import Warehouse
from spokehouse.operators.history import ExtractWindow
from spokehouse.plans.feeds import TRIPS
from spokehouse.plans.lineage import detect_fact_drift
from spokehouse.plans.mart import with_trip_date_key, derived_trips
from spokehouse.plans.staging import END_POINT, START_POINT, staged_trips
from spokehouse.plans.weather import find_changed_matches, find_changed_locations
from spokehouse.session import checkpoint, create_local_dataframe
from spokehouse.sources.days import DateSet
from spokehouse.sources.tables import Table


def repair_trips(warehouse: Warehouse, run: Run) -> DataFrame:
    """Snapshot trips up to the latest start time in the history and rebuild the affected dates.

    Returns one row per affected date, with its new and changed key counts and its trip count and
    kilometres before and after the repair.
    """
    history = warehouse.history(TRIPS)
    baseline_version = get_last_repaired_version(warehouse, "trip_repair_from", history)
    pending_days = history.changed_days(since=baseline_version)
    window_end = latest_time(history, TRIPS)
    window = ExtractWindow(TRIPS.time_column, end=window_end)
    counts = snapshot_feed(warehouse, run, TRIPS, window).counts if window_end else {}
    changed_days = {day for day, _ in counts}
    rebuild_fact_days(warehouse, changed_days | pending_days, trip_repair_from=None)
    warehouse.release_gold()

    def compute_daily_totals(version: int | None, suffix: str) -> DataFrame:
        trip_history = history.read(DateSet.of(changed_days), version=version)
        trips = derived_trips(
            staged_trips(trip_history, [*START_POINT, *END_POINT], sieve=True)
        )
        return trips.groupBy("start_date").agg(
            F.expr(f"count(*) AS trips_{suffix}"),
            F.expr(f"sum(trip_distance_meters) / 1000 AS km_{suffix}"),
        )

    key_counts = [
        (day, counts[day, "new"], counts[day, "changed"]) for day in changed_days
    ]
    report = create_local_dataframe(
        warehouse.spark, key_counts, "start_date date, new_keys long, changed_keys long"
    )
    return (
        report.join(
            compute_daily_totals(baseline_version, "before"), "start_date", "left"
        )
        .join(compute_daily_totals(None, "after"), "start_date", "left")
        .fillna(0, ["trips_before", "trips_after"])
        .select(*report.columns, "trips_before", "trips_after", "km_before", "km_after")
    )


def rematch_weather(warehouse: Warehouse) -> DataFrame:
    """Merge all bronze readings, including late ones, and rebuild dates whose trip matches change.

    Returns the rematched trips with their old and new weather IDs. A match never crosses midnight,
    so only the locations and days with changed readings are checked.
    """
    dimension = warehouse.dim_weather
    baseline_version = get_last_repaired_version(
        warehouse, "weather_repair_from", dimension
    )
    pending_days = dimension.changed_days(since=baseline_version)
    changes = merge_readings(warehouse, read_bronze_weather(warehouse))
    days = DateSet.of(
        [*dimension.days_of(changes.filter("merge_action = 'inserted'")), *pending_days]
    )

    trip_history = warehouse.history(TRIPS).read(days)
    trips = derived_trips(staged_trips(trip_history, START_POINT, sieve=True))
    old_dim = dimension.read(days, version=baseline_version)
    new_dim = dimension.read(days)
    rematched = find_changed_matches(
        trips, old_dim, new_dim, checkpoint(find_changed_locations(old_dim, new_dim))
    )
    report_columns = [
        "bike_id",
        "start_time",
        "dim_date_id_trip",
        "old_weather_id",
        "new_weather_id",
    ]
    rematched = checkpoint(
        with_trip_date_key(rematched, warehouse.calendar()).select(
            *report_columns, "start_date"
        )
    )
    rematched_days = [
        day for (day,) in rematched.select("start_date").distinct().collect()
    ]
    rebuild_fact_days(warehouse, rematched_days, weather_repair_from=None)
    warehouse.release_gold()
    return rematched.select(*report_columns)


def stale_dates(warehouse: Warehouse) -> DataFrame:
    """Return the date keys whose stored fact rows are out of sync with the history and dimension.

    A refresh skips dates before the watermark, even if its snapshot changed their trips.
    """
    expected = build_fact_rows(
        warehouse, staged_trips(warehouse.history(TRIPS).read(), sieve=True)
    )
    return detect_fact_drift(warehouse.fact_trips.read(), expected)


def rebuild_stale_dates(warehouse: Warehouse) -> DataFrame:
    """Rebuild and return the dates reported by :func:`stale_dates`."""
    stale = checkpoint(stale_dates(warehouse))
    rebuild_fact_days(warehouse, warehouse.fact_trips.days_of(stale))
    warehouse.release_gold()
    return stale


def get_last_repaired_version(
    warehouse: Warehouse, metadata_key: str, table: Table
) -> int:
    """Record the baseline version of ``table`` in the fact table's metadata and return it.

    Uses the version left by an interrupted repair, if any, and otherwise the current version.
    """
    version = (
        warehouse.fact_trips.version().notes.get(metadata_key) or table.version().number
    )
    warehouse.fact_trips.note(**{metadata_key: version})
    return version
