"""Tests for file ingestion into bronze: ordering, quarantine, logging and restarts."""

from pathlib import Path
from urllib.parse import unquote

import pytest

from spokehouse.jobs import exports, ingest
from spokehouse.jobs.runs import Run
from spokehouse.jobs.snapshot import snapshot_feed
from spokehouse.plans.feeds import TRIPS, WEATHER
from spokehouse.sources.landing import LandingZone
from spokehouse.sources.tables import Table
from tests.support import logged, reading, stop, trip, collect_sorted_tuples, write_csv

TEN = "2019-01-01 10:00:00"
NOON = "2019-01-02 12:00:00"


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


def bronze(warehouse) -> list[tuple]:
    return collect_sorted_tuples(
        warehouse.bronze(TRIPS).read(), "starttime", "tripduration", "meta_filename"
    )


def test_ingest_respects_max_files_and_advances_past_empty_file(warehouse, landing):
    write_csv(landing / "0 docks.csv", [{"dock": "1"}], ["dock"])
    write_csv(landing / "1.csv", [])
    write_csv(landing / "2.csv", [trip(TEN), trip(None)])
    files_per_run = [
        ingest.ingest_trips(warehouse, landing, Run(), max_files=1) for _ in range(3)
    ]
    assert files_per_run == [["1.csv"], ["2.csv"], []]
    assert bronze(warehouse) == [(TEN, "600", "2.csv")]
    assert collect_sorted_tuples(
        warehouse.quarantine("trip_files").read(), "meta_filename", "reject_reason"
    ) == [
        ("0 docks.csv", "rejected_file"),
        ("0 docks.csv", "rejected_file"),
        ("2.csv", "null_key"),
    ]
    single_file_statuses = ["STARTED", "LOADING", "LOADED", "FINISHED"]
    statuses = [*single_file_statuses, *single_file_statuses, "STARTED", "FINISHED"]
    assert logged(warehouse) == [f"INGESTION_TRIPS {status}" for status in statuses]


def test_fully_superseded_file_is_not_reingested(warehouse, landing):
    write_csv(landing / "1.csv", [trip(TEN)])
    ingest.reload_trips(warehouse, landing, Run())
    write_csv(landing / "2.csv", [trip(TEN, tripduration="5")])
    assert ingest.ingest_trips(warehouse, landing, Run()) == ["2.csv"]
    assert ingest.ingest_trips(warehouse, landing, Run()) == []
    assert bronze(warehouse) == [(TEN, "5", "2.csv")]


def test_file_is_marked_loaded_only_after_successful_write(
    warehouse, landing, monkeypatch
):
    write_csv(landing / "1.csv", [trip(TEN)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "rewrite", stop)
        ingest.ingest_trips(warehouse, landing, Run())
    assert logged(warehouse) == [
        f"INGESTION_TRIPS {status}" for status in ("STARTED", "LOADING", "FAILED")
    ]
    assert ingest.ingest_trips(warehouse, landing, Run()) == ["1.csv"]


def test_failure_before_logging_does_not_restore_superseded_rows(
    warehouse, landing, monkeypatch
):
    write_csv(landing / "1.csv", [trip(TEN)])
    write_csv(landing / "2.csv", [trip(TEN, tripduration="5")])
    original_record = warehouse.log.record

    def fail_on_loaded_status(run, step, status, *details):
        (stop if status == "LOADED" else original_record)(run, step, status, *details)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse.log, "record", fail_on_loaded_status)
        ingest.ingest_trips(warehouse, landing, Run())
    assert ingest.ingest_trips(warehouse, landing, Run()) == []
    assert bronze(warehouse) == [(TEN, "5", "2.csv")]


def test_reload_overwrites_rows_and_schema_only_on_success(warehouse, landing, raw):
    warehouse.bronze(TRIPS).overwrite(raw(trip(NOON)))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        ingest.reload_trips(warehouse, landing, Run())
    assert bronze(warehouse) == [(NOON, "600", "a.csv")]

    columns = ["bikeid", "starttime", "frame kind"]
    write_csv(landing / "1.csv", [trip(TEN, **{"frame kind": "cargo"})] * 2, columns)
    ingest.reload_trips(warehouse, landing, Run(), follow_headers=True)
    expected = {
        "starttime": TEN,
        "bikeid": "1",
        "frame_kind": "cargo",
        "meta_filename": "1.csv",
    }
    assert [row.asDict() for row in warehouse.bronze(TRIPS).read().collect()] == [
        expected
    ] * 2


def test_added_columns_propagate_to_history(warehouse, landing, raw):
    header_to_column = {
        "bike-type": "bike-type",
        "2nd rider": "2nd_rider",
        "price (usd)": "price_(usd)",
        "élan": "élan",
        "a.b`c": "a.b`c",
        "BikeId": "BikeId_2",
        "scd_key": "source_scd_key",
        "line": "source_line",
    }
    warehouse.bronze(TRIPS).overwrite(raw(trip(TEN)))
    snapshot_feed(warehouse, Run(), TRIPS)
    write_csv(
        landing / "1.csv",
        [trip(TEN, **header_to_column)],
        [*TRIPS.keys, *header_to_column],
    )
    ingest.reload_trips(warehouse, landing, Run(), follow_headers=True)
    snapshot_feed(warehouse, Run(), TRIPS)
    expired_row, current_row = (
        warehouse.history(TRIPS).read().orderBy("scd_is_current").collect()
    )
    assert all(
        expired_row[name] is None and current_row[name] == name
        for name in header_to_column.values()
    )


@pytest.fixture
def scanned(monkeypatch) -> list:
    """Record the filenames read by ``LandingZone.lines``, or ``None`` for a full directory scan."""
    filenames, original_lines = [], LandingZone.lines

    def spy_lines(self, uris=None):
        filenames.extend(
            [None] if uris is None else (Path(unquote(uri)).name for uri in uris)
        )
        return original_lines(self, uris)

    monkeypatch.setattr(LandingZone, "lines", spy_lines)
    return filenames


def test_each_file_is_scanned_once_across_runs(warehouse, landing, scanned):
    write_csv(landing / "0 docks.csv", [{"dock": "1"}], ["dock"])
    for name in "12":
        write_csv(landing / f"{name}.csv", [trip(TEN, name)])
    for _ in range(3):
        ingest.ingest_trips(warehouse, landing, Run(), max_files=1)
    assert scanned == ["0 docks.csv", "1.csv", "2.csv"]


def test_rejected_files_are_quarantined_once_across_landing_directories(
    warehouse, tmp_path
):
    for folder in "ab":
        write_csv(tmp_path / "in" / folder / f"bad_{folder}.csv", [], ["dock"])
        write_csv(tmp_path / "in" / folder / f"_{folder}.csv", [trip(TEN)])
    ingest.ingest_trips(warehouse, tmp_path / "in" / "a", Run())
    ingest.reload_trips(warehouse, tmp_path / "in" / "b", Run())
    ingest.reload_trips(warehouse, tmp_path / "in" / "a", Run())
    assert collect_sorted_tuples(
        warehouse.quarantine("trip_files").read(), "file_path", "reject_reason"
    ) == [
        ("_a.csv", "hidden_file"),
        ("_b.csv", "hidden_file"),
        ("bad_a.csv", "rejected_file"),
        ("bad_b.csv", "rejected_file"),
    ]


def test_csv_ingest_maps_columns_by_header_and_skips_unchanged_files(
    warehouse, landing, scanned
):
    def ingest_and_collect() -> list[dict]:
        table = exports.ingest_csv(
            warehouse, landing, Run(), "docks", "Dock Id", ["version"]
        )
        return [row.asDict() for row in table.read().orderBy("dock_id").collect()]

    landing.mkdir()
    (landing / "1.csv").write_text("DOCK ID,Free,VERSION\n1,5,2\n2,7,1\n,9,9\n")
    (landing / "2.csv").write_text("free\n3\n")
    assert [row["free"] for row in ingest_and_collect()] == ["5", "7"]
    (landing / "3.csv").write_text("version,note,dock_id\n1,older,1\n2,newer,2\n")
    assert ingest_and_collect() == [
        {"dock_id": "1", "free": "5", "version": "2", "note": None},
        {"dock_id": "2", "free": None, "version": "2", "note": "newer"},
    ]
    assert sorted(scanned) == ["1.csv", "2.csv", "3.csv"]
    assert collect_sorted_tuples(
        warehouse.quarantine("docks_files").read(), "line", "reject_reason"
    ) == [
        (",9,9", "null_key"),
        ("3", "rejected_file"),
        ("free", "rejected_file"),
    ]


def test_weather_ingest_keeps_latest_record_regardless_of_arrival_order(
    warehouse, landing
):
    newer_reading = reading(TEN, weather_main="Snow", metadata_file_last_modified=NOON)
    write_csv(landing / "new" / "w.csv", [newer_reading, reading("")], WEATHER.columns)
    write_csv(
        landing / "old" / "w.csv", [reading(TEN), reading(NOON)], WEATHER.columns[::-1]
    )
    with (landing / "old" / "w.csv").open("a") as file:
        # Append a synthetic truncated record.
        file.write("2019-01-03 00:00:00,cut off\r\n")
    for folder in ("new", "old", "old"):
        exports.ingest_weather(warehouse, landing / folder, Run(folder))
    bronze_df = warehouse.bronze(WEATHER).read()
    assert collect_sorted_tuples(bronze_df, "time_readable", "weather_main") == [
        (TEN, "Snow"),
        (NOON, "Rain"),
    ]
    rejected_df = warehouse.quarantine("weather_files").read()
    assert collect_sorted_tuples(rejected_df, "reject_reason") == [
        ("malformed_record",),
        ("null_key",),
    ]
