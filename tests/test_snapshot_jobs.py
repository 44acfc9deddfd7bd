"""Tests for SCD2 snapshot jobs: extract windows, control rows and backfills."""

from datetime import date

import pytest

from spokehouse.jobs import snapshot, windows
from spokehouse.jobs.deploy import deploy, seed_snapshot_control
from spokehouse.jobs.ingest import reload_trips
from spokehouse.jobs.runs import Run
from spokehouse.jobs.warehouse import CONTROL_SCHEMA, Warehouse
from spokehouse.operators.history import ExtractWindow, create_current_versions
from spokehouse.plans.feeds import TRIPS, WEATHER, Feed
from spokehouse.plans.staging import staged_trips
from spokehouse.queries.export import RUN_TIME, Export
from spokehouse.queries.history import snapshot_reexported_trips, snapshot_schema_change
from spokehouse.queries.statements import statement
from spokehouse.sources.replay import restore_files
from tests.awkward_export import write_export
from tests.support import (
    assert_matches_sql,
    parse_timestamp,
    logged,
    open_export,
    reading,
    stop,
    trip,
    collect_sorted_tuples,
)

JAN = "2019-01-05 10:00:00"
FEB = "2019-02-03 10:00:00"


def get_trip_durations(warehouse) -> list[tuple]:
    return collect_sorted_tuples(
        warehouse.history(TRIPS).read(), "starttime", "tripduration", "scd_is_current"
    )


def get_extract_window_starts(warehouse) -> dict:
    control_df = warehouse.snapshot_control.read()
    return dict(
        collect_sorted_tuples(control_df, "source_table_name", "extract_timestamp_from")
    )


def test_deploy_replaces_control_rows_and_is_idempotent(warehouse, frame):
    existing_rows = [
        ("b", "s", name, "id", None, None, 7, False, None)
        for name in ("TRIPS", "DOCKS")
    ]
    warehouse.snapshot_control.overwrite(frame(CONTROL_SCHEMA, existing_rows))
    for _ in range(2):
        deploy(warehouse, Run())
        seed_rows = collect_sorted_tuples(
            warehouse.snapshot_control.read(), "key_columns", "extract_range_in_days"
        )
        assert seed_rows == [("starttime,bikeid", 30), ("time_readable", 730)]
        assert warehouse.dim_date.read().count() == 761
    assert logged(warehouse) == ["DEPLOYMENT STARTED", "DEPLOYMENT FINISHED"] * 2


def test_windowed_snapshot_rewrites_only_changed_partitions(warehouse, raw):
    history_table = warehouse.history(TRIPS)
    history_table.overwrite(raw(trip("2018-01-01 00:00:00")))
    warehouse.bronze(TRIPS).overwrite(raw(trip(JAN), trip(FEB)))
    assert snapshot.snapshot_feed(warehouse, Run("first"), TRIPS).total("new") == 2

    corrected_trips = (
        trip(JAN, tripduration="1"),
        trip(FEB, tripduration="2"),
        trip(JAN, None),
    )
    warehouse.bronze(TRIPS).overwrite(raw(*corrected_trips))
    snapshot_args = (
        "TRIPS",
        "starttime, bikeid",
        "starttime",
        "2019-01-01T00:00:00Z",
        30,
    )
    version_before = history_table.version().number
    changes = snapshot.snapshot_table(warehouse, Run("second"), *snapshot_args)
    assert changes.counts == {(date(2019, 1, 5), "changed"): 1}
    assert history_table.changed_days(since=version_before) == {date(2019, 1, 5)}
    assert get_trip_durations(warehouse) == [
        (JAN, "1", True),
        (JAN, "600", False),
        (FEB, "600", True),
    ]

    parts_before = history_table.version().parts
    assert not snapshot.snapshot_table(warehouse, Run("third"), *snapshot_args).counts
    assert history_table.version().parts == parts_before
    assert warehouse.quarantine("trips_keyless").read().count() == 1


@pytest.mark.parametrize(
    "arguments",
    [
        ("DOCKS", "dock"),
        ("TRIPS", ""),
        ("TRIPS", "bikeid"),
        ("TRIPS", TRIPS.keys, "ended", JAN, 30),
        ("TRIPS", TRIPS.keys, "starttime", "January", 30),
    ],
)
def test_snapshot_rejects_invalid_parameters(warehouse, arguments):
    with pytest.raises(ValueError):
        snapshot.snapshot_table(warehouse, Run(), *arguments)
    assert not warehouse.history(TRIPS).exists()


def test_extract_window_supports_non_key_column(warehouse, raw, frame):
    warehouse.bronze(TRIPS).overwrite(raw(trip(JAN, stoptime=JAN)))
    snapshot.snapshot_feed(warehouse, Run(), TRIPS)
    warehouse.bronze(TRIPS).overwrite(
        raw(trip(JAN, stoptime=FEB, tripduration="9"), trip(FEB))
    )
    control_row = (
        "b",
        "s",
        "TRIPS",
        "starttime,bikeid",
        "stoptime",
        parse_timestamp("2019-02-01"),
        5,
        True,
        None,
    )
    warehouse.snapshot_control.overwrite(frame(CONTROL_SCHEMA, [control_row]))
    windows.snapshot_configured_tables(warehouse, Run())
    assert get_trip_durations(warehouse) == [(JAN, "600", False), (JAN, "9", True)]
    assert get_extract_window_starts(warehouse) == {"TRIPS": parse_timestamp(FEB)}


def test_new_source_requires_only_feed_and_control_row(spark, raw, frame, tmp_path):
    checks_feed = Feed(
        "CHECKS", ("dock", "seen_at", "free"), ("dock", "seen_at"), "seen_at", ()
    )
    warehouse = Warehouse(spark, tmp_path, feeds={checks_feed.name: checks_feed})
    control_row = (
        "b",
        "s",
        "CHECKS",
        "dock, seen at",
        "seen at",
        parse_timestamp("2019-01-01"),
        7,
        True,
        None,
    )
    warehouse.snapshot_control.overwrite(frame(CONTROL_SCHEMA, [control_row]))
    for free_count in ("3", "4"):
        warehouse.bronze(checks_feed).overwrite(
            raw({"dock": "1", "seen_at": JAN, "free": free_count})
        )
        windows.snapshot_configured_tables(warehouse, Run())
    history_df = warehouse.history(checks_feed).read()
    assert collect_sorted_tuples(history_df, "free", "scd_is_current") == [
        ("3", False),
        ("4", True),
    ]


def test_history_with_uppercase_columns_keeps_versions_and_can_be_staged(
    warehouse, raw
):
    versions_df = create_current_versions(
        raw(trip(JAN), trip(FEB)), TRIPS.keys, parse_timestamp("2019-03-01")
    )
    warehouse.history(TRIPS).overwrite(
        versions_df.toDF(*map(str.upper, versions_df.columns))
    )
    warehouse.bronze(TRIPS).overwrite(
        raw(trip(JAN, "2"), trip(JAN, tripduration="1"), trip(FEB))
    )
    changes = snapshot.snapshot_table(warehouse, Run(), "TRIPS", "STARTTIME,BIKEID")
    assert (changes.total("new"), changes.total("changed")) == (1, 1)
    expected = [
        (JAN, "1", True),
        (JAN, "600", False),
        (JAN, "600", True),
        (FEB, "600", True),
    ]
    assert get_trip_durations(warehouse) == expected
    staged_df = staged_trips(warehouse.history(TRIPS).read(version=1), ["tripduration"])
    assert collect_sorted_tuples(staged_df, "trip_duration_seconds") == [(600,), (600,)]


def test_snapshot_source_tracks_typed_table_and_quarantines_null_keys_once(
    warehouse, frame
):
    def run_snapshot(month: int, rows: list[tuple], window=None) -> tuple[int, int]:
        source_df = frame(
            "`Dock Id` int, load double, opened date", [*rows, (None, 0.0, None)]
        )
        run = Run(time=parse_timestamp(f"2019-0{month}-01"))
        changes = snapshot.snapshot_source(
            warehouse, run, "docks", source_df, "dock id", window
        )
        return changes.total("new"), changes.total("changed")

    initial_rows = [
        (1, float("nan"), date(2019, 1, 1)),
        (2, None, date(2019, 1, 3)),
        (3, 1.0, None),
    ]
    updated_rows = [initial_rows[0], (2, 0.0, date(2019, 1, 3)), initial_rows[2]]
    assert run_snapshot(
        1, initial_rows, ExtractWindow.of("OPENED", parse_timestamp("2019-01-01"), 2)
    ) == (2, 0)
    assert run_snapshot(2, updated_rows) == (1, 1)
    assert run_snapshot(3, updated_rows) == (0, 0)
    history_df = warehouse.source_history("docks").read()
    assert collect_sorted_tuples(
        history_df, "dock_id", "scd_start_timestamp", "scd_end_timestamp"
    ) == [
        (1, parse_timestamp("2019-01-01"), None),
        (2, parse_timestamp("2019-01-01"), parse_timestamp("2019-02-01")),
        (2, parse_timestamp("2019-02-01"), None),
        (3, parse_timestamp("2019-02-01"), None),
    ]
    assert warehouse.quarantine("docks_keyless").read().count() == 1
    for invalid_keys in ("", "colour"):
        with pytest.raises(snapshot.InvalidSnapshot):
            snapshot.snapshot_source(
                warehouse, Run(), "docks", history_df.select("dock_id"), invalid_keys
            )


def test_extract_windows_advance_atomically_once_per_run(warehouse, raw, monkeypatch):
    seed_snapshot_control(warehouse)
    warehouse.bronze(TRIPS).overwrite(raw(trip(JAN), trip(FEB)))
    warehouse.bronze(WEATHER).overwrite(raw(reading(FEB)))
    run = Run()
    original_latest_time = snapshot.latest_time

    def fail_on_weather_feed(history, feed, column):
        return (stop if feed is WEATHER else original_latest_time)(
            history, feed, column
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(snapshot, "latest_time", fail_on_weather_feed)
        windows.snapshot_configured_tables(warehouse, run)
    assert set(get_extract_window_starts(warehouse).values()) == {
        parse_timestamp("2019-01-01")
    }
    for _ in range(2):
        windows.snapshot_configured_tables(warehouse, run)
        assert get_extract_window_starts(warehouse) == {
            "TRIPS": parse_timestamp(JAN),
            "WEATHER": parse_timestamp(FEB),
        }
    assert get_trip_durations(warehouse) == [(JAN, "600", True)]


def test_backfill_resumes_and_reports_gap(warehouse, raw, caplog):
    seed_snapshot_control(warehouse)
    warehouse.bronze(TRIPS).overwrite(
        raw(trip(JAN), trip(FEB), trip("2019-06-01 00:00:00"))
    )
    windows.snapshot_configured_tables(warehouse, Run())
    report_df = windows.build_backfill_report(
        warehouse, windows.backfill(warehouse, Run(), "TRIPS")
    )
    assert collect_sorted_tuples(
        report_df, "window_start", "new_keys", "next_from", "keys_beyond"
    ) == [
        (parse_timestamp(JAN), 1, parse_timestamp(FEB), 1),
        (parse_timestamp(FEB), 0, parse_timestamp(FEB), 1),
    ]
    assert "left 1 later keys unloaded" in caplog.text


def test_reexport_adds_new_columns_and_retains_dropped_column_in_history(
    spark, warehouse, exports, tmp_path
):
    lines_df = spark.read.parquet(f"{exports['sf0.001']}/trip_reexport_lines.parquet")
    Export(spark, exports["sf0.001"]).lend("trips_snapshot", warehouse.history(TRIPS))
    reload_trips(
        warehouse,
        restore_files(lines_df, str(tmp_path / "in")),
        Run(),
        follow_headers=True,
    )
    snapshot.snapshot_feed(warehouse, Run(time=parse_timestamp("2019-06-01")), TRIPS)
    bronze_columns = set(warehouse.bronze(TRIPS).columns())
    history_df = warehouse.history(TRIPS).read()
    assert bronze_columns - set(TRIPS.columns) and bronze_columns < set(
        history_df.columns
    )
    with_birth_year_df = history_df.filter("birth_year IS NOT NULL")
    assert max(collect_sorted_tuples(with_birth_year_df, "scd_start_timestamp")) < (
        parse_timestamp("2019-06-01"),
    )


def test_history_schema_evolves_when_reload_adds_column(spark, exports):
    history_df = snapshot_schema_change(spark, exports["sf0.001"])
    with_new_column_df = history_df.filter("frame_kind IS NOT NULL")
    assert set(collect_sorted_tuples(with_new_column_df, "scd_start_timestamp")) == {
        (parse_timestamp("2019-06-01"),)
    }
    landed_cte = f"WITH landed_trips AS ({statement('stream_ingest_trip_files')})"
    expected_sql = (
        f"{landed_cte} SELECT * FROM ({statement('updated_trips', 'landed_trips')})"
    )
    assert_matches_sql(
        history_df.drop("frame_kind"), open_export(exports["sf0.001"]), expected_sql
    )


def test_reexport_versions_only_corrected_enriched_and_new_trips(spark, tmp_path):
    def make_version(bike_id: str) -> dict:
        trip_fields = {
            "starttime": JAN,
            "bikeid": bike_id,
            "tripduration": "60",
            "birth_year": "1980",
        }
        values = (
            dict.fromkeys(TRIPS.columns) | trip_fields | {"meta_filename": "week.csv"}
        )
        return {
            "scd_key": bike_id,
            **values,
            "start": parse_timestamp("2019-02-01"),
            "end": None,
            "current": True,
        }

    lines = ["bikeid,starttime,tripduration,price (usd)"]
    lines += [f"1,{JAN},60,", f"2,{JAN},61,", f"3,{JAN},60,2.5", f"5,{JAN},60,"]
    tables = {
        "trips_snapshot": [make_version(bike_id) for bike_id in "1234"],
        "trip_reexport_lines": [
            {"file_path": "week.csv", "line_no": line_number, "line_text": line}
            for line_number, line in enumerate(lines, 1)
        ],
    }
    history_df = snapshot_reexported_trips(spark, str(write_export(tmp_path, tables)))
    is_new = history_df["scd_start_timestamp"].cast("string") == str(RUN_TIME)
    assert collect_sorted_tuples(
        history_df.filter(~is_new), "bikeid", "birth_year", "scd_is_current"
    ) == [
        ("1", "1980", True),
        ("2", "1980", False),
        ("3", "1980", False),
        ("4", "1980", True),
    ]
    assert collect_sorted_tuples(
        history_df.filter(is_new), "bikeid", "tripduration", "`price_(usd)`"
    ) == [
        ("2", "61", None),
        ("3", "60", "2.5"),
        ("5", "60", None),
    ]
