"""Load the gold weather dimension and trip fact from the history tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.jobs.runs import LOAD_DATA_MART, Run
from spokehouse.jobs.snapshot import latest_time
from spokehouse.jobs.warehouse import Warehouse
from spokehouse.operators.history import current_versions
from spokehouse.operators.merging import compute_merge_changes, upsert_by_key
from spokehouse.operators.watermarks import (
    DEFAULT_WATERMARK,
    filter_after_watermark,
    high_watermark,
)
from spokehouse.plans import mart, staging
from spokehouse.plans.calendar import Calendar
from spokehouse.plans.feeds import TRIPS, WEATHER, Feed
from spokehouse.session import checkpoint, run_concurrently
from spokehouse.sources.days import DateSet

DIM_WEATHER_WATERMARK = "DIM_WEATHER"
FACT_TRIPS_WATERMARK = "FACT_TRIPS"

_STAGING_REJECT_FILTERS = {
    TRIPS: staging.unkeyed_trips,
    WEATHER: staging.untimed_weather,
}


def quarantine_unstageable(
    warehouse: Warehouse, run: Run, feed: Feed, days: DateSet | None = None
) -> None:
    """Quarantine current rows, undated or within ``days``, whose key cannot be cast."""
    history = warehouse.history(feed).read(days and days.or_undated())
    rejected = _STAGING_REJECT_FILTERS[feed](current_versions(history))
    warehouse.set_aside(f"{feed.name.lower()}_unstageable", rejected, run.id)


def merge_readings(
    warehouse: Warehouse,
    readings: DataFrame,
    watermark: datetime = DEFAULT_WATERMARK,
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Merge staged readings after ``watermark`` into the dimension and return the affected rows.

    By default, only a change in ``mart.MERGE_COMPARE_COLUMNS`` triggers an update. With
    ``null_safe``, a change in any updatable column does, including a change to or from null.
    """
    dimension = warehouse.dim_weather
    source = mart.enrich_readings(
        filter_after_watermark(readings, "time_readable", watermark)
    )
    if not dimension.exists():
        dimension.overwrite(source)
        return dimension.read().withColumn("merge_action", F.lit("inserted"))
    compare_columns = (
        mart.MERGE_UPDATE_COLUMNS if null_safe else mart.MERGE_COMPARE_COLUMNS
    )
    target = dimension.read(_days_from_watermark(watermark))
    changes = checkpoint(
        compute_merge_changes(
            target,
            source,
            mart.DIMENSION_KEY,
            compare_columns,
            mart.MERGE_UPDATE_COLUMNS,
            null_safe=null_safe,
        )
    )
    upserts = changes.drop("merge_action")
    dimension.rewrite(
        dimension.days_of(upserts),
        lambda existing: upsert_by_key(existing, upserts, mart.DIMENSION_KEY),
    )
    return changes


def read_bronze_weather(warehouse: Warehouse, days: DateSet | None = None) -> DataFrame:
    """Stage weather readings directly from bronze, deduplicated by timestamp."""
    return staging.stage_bronze_weather(
        warehouse.bronze(WEATHER).read(days), sieve=True
    )


def load_weather(warehouse: Warehouse, run: Run) -> None:
    """Merge history readings after the watermark, then set it to the latest history timestamp."""
    history = warehouse.history(WEATHER)
    watermark = (
        warehouse.mark(DIM_WEATHER_WATERMARK)
        if warehouse.dim_weather.exists()
        else DEFAULT_WATERMARK
    )
    readings = staging.stage_weather_history(
        history.read(_days_from_watermark(watermark)), sieve=True
    )
    _, new_watermark = run_concurrently(
        warehouse.spark,
        lambda: merge_readings(warehouse, readings, watermark),
        lambda: latest_time(history, WEATHER),
    )
    warehouse.store_mark(DIM_WEATHER_WATERMARK, new_watermark, run)


def load_weather_from_bronze(warehouse: Warehouse, run: Run) -> None:
    """Merge bronze readings after the watermark and advance it, bypassing the snapshot."""
    watermark = warehouse.mark(DIM_WEATHER_WATERMARK)
    _, new_watermark = run_concurrently(
        warehouse.spark,
        lambda: merge_readings(
            warehouse,
            read_bronze_weather(warehouse, _days_from_watermark(watermark)),
            watermark,
        ),
        lambda: latest_time(warehouse.bronze(WEATHER), WEATHER),
    )
    if new_watermark and new_watermark > watermark:
        warehouse.store_mark(DIM_WEATHER_WATERMARK, new_watermark, run)


def build_fact_rows(warehouse: Warehouse, trips: DataFrame) -> DataFrame:
    """Build fact rows from staged trips using the stored weather dimension and calendar."""
    return mart.build_trip_fact(
        trips, warehouse.dim_weather.read(), warehouse.calendar()
    )


def overwrite_fact(warehouse: Warehouse, trips: DataFrame, **notes) -> None:
    """Overwrite the fact table from staged trips, recording the calendar in the commit metadata."""
    calendar = str(warehouse.calendar())
    warehouse.fact_trips.overwrite(
        build_fact_rows(warehouse, trips), calendar=calendar, **notes
    )


def rebuild_fact_days(
    warehouse: Warehouse,
    days: Iterable[date | None],
    trips_on: Callable[[DateSet], DataFrame] | None = None,
    **notes,
) -> set[date | None]:
    """Fully recompute the fact partitions for ``days`` and return the replaced date keys.

    ``trips_on`` returns the staged trips for a set of days and defaults to reading the history
    table. Days outside the calendar share the null date key, so rebuilding one rebuilds them all.
    If the calendar has changed since the last load, trips that entered or left its range are
    rekeyed in the same commit.
    """
    fact = warehouse.fact_trips
    calendar = warehouse.calendar()
    history = warehouse.history(TRIPS)
    trips_on = trips_on or (
        lambda trip_days: staging.staged_trips(history.read(trip_days), sieve=True)
    )
    previous_calendar = Calendar.parse(
        fact.version().notes.get("calendar", str(calendar))
    )
    rekeyed_days = set()
    if previous_calendar != calendar:
        trips = trips_on(
            calendar.days_beyond(previous_calendar)
            | previous_calendar.days_beyond(calendar)
        )
        rekeyed_days = {
            day for (day,) in trips.selectExpr("date(start_time)").distinct().collect()
        }

    replaced_days = calendar.key_days(days) | (rekeyed_days and rekeyed_days | {None})
    event_days = calendar.event_days(calendar.key_days(replaced_days))
    fact_rows = mart.build_trip_fact(
        trips_on(event_days), warehouse.dim_weather.read(event_days), calendar
    )
    fact.replace_days(replaced_days, fact_rows, calendar=str(calendar), **notes)
    return replaced_days


def get_pending_trips(warehouse: Warehouse) -> DataFrame:
    """Return current trip versions, with typed keys, that start after the fact watermark."""
    watermark = warehouse.mark(FACT_TRIPS_WATERMARK)
    recent_trips = current_versions(
        warehouse.history(TRIPS).read(_days_from_watermark(watermark))
    )
    return filter_after_watermark(
        staging.filter_valid_key_trips(recent_trips), "start_time", watermark
    )


def load_trips(warehouse: Warehouse, run: Run) -> set[date | None]:
    """Rebuild the fact partitions with trips after the watermark, then update the watermark.

    Returns the replaced date keys. Runs a full load if the fact table does not exist. A restarted
    run that has already committed its partitions only updates the watermark.
    """
    history = warehouse.history(TRIPS)
    fact = warehouse.fact_trips
    replaced_days: set[date | None] = set()
    if not fact.exists():
        overwrite_fact(
            warehouse,
            staging.staged_trips(history.read(), sieve=True),
            loaded_by=run.id,
        )
    elif fact.version().notes.get("loaded_by") != run.id:
        days = history.days_of(get_pending_trips(warehouse))
        replaced_days = rebuild_fact_days(warehouse, days, loaded_by=run.id)
    warehouse.store_mark(
        FACT_TRIPS_WATERMARK, high_watermark(fact.read_tail(), "max_start_time"), run
    )
    return replaced_days


def load_data_mart(warehouse: Warehouse, run: Run, *, strict: bool = False) -> None:
    """Load the weather dimension, then the fact that references it, and publish both for reporting.

    With ``strict``, nothing is loaded if any current value fails to cast. A restarted run that has
    already committed the fact table skips the weather load and quarantine steps.
    """
    with warehouse.log.step(run, LOAD_DATA_MART):
        if strict:
            staging.validate_casts(
                *(warehouse.history(feed).read() for feed in (TRIPS, WEATHER))
            )
        if warehouse.fact_trips.version().notes.get("loaded_by") != run.id:
            pending_days = _days_from_watermark(warehouse.mark(FACT_TRIPS_WATERMARK))
            run_concurrently(
                warehouse.spark,
                lambda: load_weather(warehouse, run),
                lambda: quarantine_unstageable(
                    warehouse, run, WEATHER, DateSet.of([None])
                ),
                lambda: quarantine_unstageable(warehouse, run, TRIPS, pending_days),
            )
        load_trips(warehouse, run)
        warehouse.release_gold()


def _days_from_watermark(watermark: datetime) -> DateSet | None:
    return (
        None
        if watermark == DEFAULT_WATERMARK
        else DateSet.between(watermark.date(), None)
    )
