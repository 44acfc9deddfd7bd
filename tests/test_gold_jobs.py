"""Tests for gold jobs on a daily-partitioned warehouse: incremental loads, failures and repairs."""

from datetime import date
from shutil import copytree

import pytest
from pyspark.sql import functions as F

from spokehouse.jobs import bike_marks, corrections, gold, repair
from spokehouse.jobs.deploy import deploy, publish_calendar
from spokehouse.jobs.refresh import refresh
from spokehouse.jobs.runs import Run
from spokehouse.jobs.snapshot import snapshot_feed
from spokehouse.jobs.warehouse import Warehouse
from spokehouse.operators.history_checks import find_invalid_keys
from spokehouse.operators.watermarks import set_watermark
from spokehouse.plans.calendar import Calendar
from spokehouse.plans.feeds import TRIPS, WEATHER
from spokehouse.plans.staging import CastError
from spokehouse.sources.tables import Table
from tests.support import (
    parse_timestamp,
    count_files_read,
    logged,
    reading,
    stop,
    trip,
    collect_sorted_tuples,
)

EARLY = "2019-01-02 09:00:00"
MORNING = "2019-01-05 08:00:00"
AFTERNOON = "2019-01-05 15:00:00"


@pytest.fixture(scope="module")
def refreshed_once(spark, raw, tmp_path_factory):
    root = tmp_path_factory.mktemp("refreshed")
    warehouse = Warehouse(spark, root)
    deploy(warehouse, Run())
    warehouse.bronze(TRIPS).overwrite(
        raw(trip(EARLY), trip(MORNING), trip(MORNING, "B-1"))
    )
    warehouse.bronze(WEATHER).overwrite(raw(reading(MORNING)))
    refresh(warehouse, Run())
    return root


@pytest.fixture
def loaded(spark, refreshed_once, tmp_path) -> Warehouse:
    """Return a warehouse with two trips in gold and watermarks at 08:00 on the second trip's date."""
    return Warehouse(spark, copytree(refreshed_once, tmp_path / "copy"))


def deliver(warehouse, feed, df):
    warehouse.bronze(feed).merge(df, feed.keys, feed.latest)


def count_trips_by(warehouse, attribute: str, **filters) -> dict:
    return dict(
        warehouse.gold().model.query(["total_trips"], [attribute], filters).collect()
    )


def test_refresh_logs_steps_and_quarantines_invalid_rows(loaded):
    assert logged(loaded)[2:] == [
        "ORCHESTRATION STARTED",
        "SNAPSHOT STARTED",
        "SNAPSHOT FINISHED",
        "LOAD_DATA_MART STARTED",
        "LOAD_DATA_MART FINISHED",
        "ORCHESTRATION FINISHED",
    ]
    assert (
        loaded.mark("FACT_TRIPS")
        == loaded.mark("DIM_WEATHER")
        == parse_timestamp(MORNING)
    )
    assert collect_sorted_tuples(
        loaded.quarantine("trips_unstageable").read(), "bikeid"
    ) == [("B-1",)]


def test_dimension_filters_propagate_to_facts_and_match_null_members(loaded):
    assert count_trips_by(loaded, "date", weather_main=["Rain"], year=[2019]) == {
        date(2019, 1, 5): 1
    }
    assert count_trips_by(loaded, "date", weather_main=[None]) == {date(2019, 1, 2): 1}
    assert count_trips_by(loaded, "weather_main", gender=["Male"]) == {}


def test_month_filter_prunes_partitions(loaded, raw, setting):
    deliver(loaded, TRIPS, raw(trip("2019-02-01 08:00:00")))
    deliver(loaded, WEATHER, raw(reading("2019-02-01 08:00:00")))
    refresh(loaded, Run())
    setting("spark.sql.adaptive.enabled", False)
    report_df = loaded.gold().model.query(
        ["total_trips"], ["weather_main"], {"month": [2]}
    )
    assert (
        count_files_read(report_df, loaded.fact_trips),
        count_files_read(report_df, loaded.dim_weather),
    ) == (1, 1)
    assert len(loaded.gold().fact_trips.inputFiles()) == 3


def test_calendar_range_change_does_not_drop_or_duplicate_trips(loaded, raw):
    deploy(loaded, Run(), Calendar(date(2019, 1, 1), date(2019, 1, 4)))
    assert count_trips_by(loaded, "dim_date_id_trip") == {None: 1, "20190102": 1}
    assert loaded.mark("FACT_TRIPS") == parse_timestamp(MORNING)

    publish_calendar(loaded, Calendar(date(2019, 1, 1), date(2019, 1, 5)))
    deliver(loaded, TRIPS, raw(trip(AFTERNOON)))
    refresh(loaded, Run())
    assert count_trips_by(loaded, "dim_date_id_trip") == {"20190102": 1, "20190105": 2}


@pytest.mark.parametrize("interrupted", [False, True])
def test_retraction_restores_superseded_trips(loaded, raw, monkeypatch, interrupted):
    bad_trips = [
        trip(EARLY, bike_id, gender="1", meta_filename="bad 1.csv") for bike_id in "12"
    ]
    deliver(
        loaded,
        TRIPS,
        raw(*bad_trips, trip("2019-01-03 09:00:00", meta_filename="bad 2.csv")),
    )
    repair.repair_trips(loaded, Run())
    if interrupted:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Table, "replace_days", stop)
            corrections.retract_files(loaded, Run(), ["bad"])
    else:
        assert collect_sorted_tuples(
            corrections.retract_files(loaded, Run(), ["bad"]).drop("km_after")
        ) == [
            ("20190102", 2, 2, 1, 2, 1),
            ("20190103", 1, 1, 0, 1, 0),
            ("20190105", 0, 0, 0, 1, 1),
        ]
    corrections.retract_files(loaded, Run(), ["bad"])
    assert count_trips_by(loaded, "gender") == {"Female": 2}
    assert loaded.quarantine("trips_retracted").read().count() == 3
    assert logged(loaded).count("INGESTION_TRIPS LOADED") == 2


def test_history_repair_restores_integrity_and_is_idempotent(loaded):
    history = loaded.history(TRIPS)
    history_df = history.read()
    backdated_df = history_df.withColumn(
        "scd_start_timestamp", F.expr("TIMESTAMP_NTZ '2019-01-06 00:00:00'")
    )
    null_key_df = history_df.limit(1).withColumn("bikeid", F.lit(None))
    history.overwrite(
        history_df.union(history_df).union(backdated_df).union(null_key_df)
    )
    results = [corrections.mend_history(loaded, Run()) for _ in range(2)]
    assert [(result.removed, result.repaired.count()) for result in results] == [
        (4, 3),
        (0, 0),
    ]
    assert (
        find_invalid_keys(history.read(), TRIPS.keys).isEmpty()
        and history.read().count() == 6
    )
    assert loaded.quarantine("trips_mended").read().count() == 4


def test_incremental_load_preserves_existing_trips_in_partition(loaded, raw):
    deliver(loaded, TRIPS, raw(trip(AFTERNOON)))
    version_before = loaded.fact_trips.version().number
    files_before = set(loaded.gold().fact_trips.inputFiles())
    refresh(loaded, Run())
    (unchanged_file,) = files_before & set(loaded.gold().fact_trips.inputFiles())
    assert "=2019-01-02/" in unchanged_file and not loaded.watermarks.exists()
    assert count_trips_by(loaded, "dim_date_id_trip") == {"20190102": 1, "20190105": 2}
    assert loaded.fact_trips.changed_days(since=version_before) == {date(2019, 1, 5)}
    assert gold.load_trips(loaded, Run()) == set()


def test_failed_load_is_not_published_and_restart_skips_finished_steps(
    loaded, raw, monkeypatch
):
    deliver(loaded, TRIPS, raw(trip(AFTERNOON)))
    deliver(loaded, WEATHER, raw(reading(AFTERNOON, weather_main="Snow")))
    run, log_offset = Run(), len(logged(loaded))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace_days", stop)
        refresh(loaded, run)
    assert loaded.mark("FACT_TRIPS") == parse_timestamp(MORNING)
    assert (loaded.dim_weather.read().count(), loaded.gold().dim_weather.count()) == (
        2,
        1,
    )

    for _ in range(2):
        refresh(Warehouse(loaded.spark, loaded.root), run)
    assert count_trips_by(loaded, "weather_main") == {None: 1, "Rain": 1, "Snow": 1}
    assert logged(loaded)[log_offset + 3 :] == [
        "LOAD_DATA_MART STARTED",
        "LOAD_DATA_MART FAILED",
        "ORCHESTRATION FAILED",
        "ORCHESTRATION STARTED",
        "LOAD_DATA_MART STARTED",
        "LOAD_DATA_MART FINISHED",
        "ORCHESTRATION FINISHED",
    ]


def test_strict_mode_raises_on_cast_failure(loaded):
    with pytest.raises(
        CastError, match="bikeid has 1 unreadable values, such as 'B-1'"
    ):
        gold.load_data_mart(loaded, Run(), strict=True)
    assert loaded.latest_release() == 1


@pytest.mark.parametrize("interrupted", [False, True])
def test_late_trips_are_backfilled_without_advancing_watermark(
    loaded, raw, monkeypatch, interrupted
):
    deliver(
        loaded,
        TRIPS,
        raw(trip(EARLY, "2"), trip("2017-05-01 00:00:00"), trip(AFTERNOON)),
    )
    if interrupted:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Table, "replace_days", stop)
            repair.repair_trips(loaded, Run())
    else:
        report_df = repair.repair_trips(loaded, Run())
        assert collect_sorted_tuples(
            report_df, "new_keys", "trips_before", "trips_after"
        ) == [(1, 0, 1), (1, 1, 2)]
    assert repair.repair_trips(loaded, Run()).isEmpty()
    assert count_trips_by(loaded, "dim_date_id_trip") == {
        None: 1,
        "20190102": 2,
        "20190105": 1,
    }
    assert loaded.mark("FACT_TRIPS") == parse_timestamp(MORNING)


@pytest.mark.parametrize("interrupted", [False, True])
def test_late_weather_rematches_loaded_trips(loaded, raw, monkeypatch, interrupted):
    deliver(loaded, WEATHER, raw(reading(EARLY, weather_main="Fog")))
    if interrupted:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Table, "replace_days", stop)
            repair.rematch_weather(loaded)
    rematched_df = repair.rematch_weather(loaded)
    assert collect_sorted_tuples(rematched_df) == [
        (1, parse_timestamp(EARLY), "20190102", None, "1_20190102090000")
    ]
    assert count_trips_by(loaded, "weather_main") == {"Fog": 1, "Rain": 1}


def test_stale_partitions_before_watermark_are_detected_and_rebuilt(loaded, raw):
    deliver(loaded, TRIPS, raw(trip(EARLY, gender="1", meta_filename="b.csv")))
    snapshot_feed(loaded, Run(), TRIPS)
    gold.load_data_mart(loaded, Run())
    assert count_trips_by(loaded, "gender") == {"Female": 2}
    assert collect_sorted_tuples(repair.rebuild_stale_dates(loaded)) == [
        ("20190102", 1, 1, 2)
    ]
    assert count_trips_by(loaded, "gender") == {"Female": 1, "Male": 1}
    assert repair.stale_dates(loaded).isEmpty()


def test_bike_watermarks_are_created_once_and_persisted_when_advanced(warehouse, raw):
    run = Run(time=parse_timestamp("2026-06-01"))
    warehouse.bronze(TRIPS).overwrite(
        raw(trip(MORNING, "1"), trip(MORNING, "2"), trip(None, "3"))
    )
    hourly_df = set_watermark(
        warehouse.watermarks.read(),
        "BIKE_2",
        parse_timestamp(MORNING),
        parse_timestamp(EARLY),
        " hour",
    )
    warehouse.watermarks.overwrite(hourly_df)
    results = [bike_marks.add_missing_watermarks(warehouse, run) for _ in range(2)]
    created_counts = [
        watermarks_df.filter("created").count() for watermarks_df in results
    ]
    assert created_counts == [1, 0]
    bike_marks.advance_watermarks(warehouse, run)
    assert collect_sorted_tuples(warehouse.watermarks.read()) == [
        ("BIKE_1", date(2019, 1, 5), None, "DAY", run.time),
        ("BIKE_2", None, parse_timestamp("2019-01-05 09:00"), "HOUR", run.time),
    ]
    quarantined_df = warehouse.quarantine("watermarks").read()
    assert collect_sorted_tuples(quarantined_df, "entity_name", "status") == [
        ("BIKE_3", "not_found")
    ]
