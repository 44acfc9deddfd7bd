"""End-to-end CLI tests, from landing file ingestion to reporting."""

import pytest

from spokehouse.cli import main
from spokehouse.plans.feeds import WEATHER
from spokehouse.queries.__main__ import main as run_query
from spokehouse.queries.catalog import discover_queries
from tests.support import reading, trip, collect_sorted_tuples, write_csv

START_TIME = "2019-01-05 10:00:00"


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner for the test warehouse that returns stdout with spaces removed."""

    def run_command(*arguments) -> str:
        main([str(tmp_path / "warehouse"), *map(str, arguments)])
        return capsys.readouterr().out.replace(" ", "")

    return run_command


@pytest.fixture
def trips(tmp_path):
    write_csv(
        tmp_path / "trips" / "1.csv",
        [trip(START_TIME), trip(START_TIME, "2", gender="1")],
    )
    return tmp_path / "trips"


@pytest.fixture
def weather(tmp_path):
    write_csv(tmp_path / "weather" / "w.csv", [reading(START_TIME)], WEATHER.columns)
    return tmp_path / "weather"


def test_warehouse_workflow_from_deploy_to_export(
    spark, run, trips, weather, tmp_path, capsys
):
    run("deploy", "--first-day", "2019-01-01", "--last-day", "2019-12-31")
    assert "|1.csv|1.csv|0|pending|1|" in run("list-files", trips)
    assert "|1.csvloaded.|2|0|0|0|2|" in run("ingest-trips", trips)
    run("ingest-weather", weather)
    assert "|fact_trips|2|2019-01-0510:00:00|" in run("refresh", "--strict")
    filter_args = ("--where", "weather_main", "Rain", "--where", "year", "2019")
    report = run("report", "--measures", "total_trips", "--by", "gender", *filter_args)
    assert "|Female|1|\n|Male|1|" in report
    run(
        "--output",
        tmp_path / "out",
        "sql",
        "SELECT bike_id, match_kind FROM int_trips_weather",
    )
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "out"))) == [
        (1, "window"),
        (2, "window"),
    ]
    assert "|0|" in run("sql", "SELECT count(*) FROM quarantine_trip_files")

    run("export", tmp_path / "export")
    run_query(["trips_by_weather", str(tmp_path / "export")])
    assert "|Rain|2|1|" in capsys.readouterr().out.replace(" ", "")


def test_build_and_manual_repair_commands(run, trips, weather, tmp_path):
    assert "|1.csv|true|||0|0|2|" in run("validate-files", trips)
    run("build", trips, weather)
    run(
        "--output",
        tmp_path / "first",
        "sql",
        "SELECT * FROM bronze_trips WHERE bikeid = '1'",
    )

    write_csv(trips / "2.csv", [trip(START_TIME, "3")])
    run("stream-trips", trips)
    run("snapshot", "TRIPS", "starttime,bikeid")
    run("rebuild-dates", "2019-01-05")
    assert "|3|" in run("report", "--measures", "total_trips")

    run("import-table", "TRIPS", tmp_path / "first")
    run("snapshot", "TRIPS", "starttime,bikeid", "--drop-missing")
    assert "|20190105|3|1|2|" in run("check-fact", "--rebuild")
    run("reload-trips", trips)
    counts_sql = (
        "SELECT count(*), (SELECT sum(trip_count) FROM fact_trips) FROM bronze_trips"
    )
    assert "|3|1|" in run("sql", counts_sql)

    run("mend-history")
    run("resize-calendar", "2020-01-01", "2020-12-31")
    assert "|NULL|2|1|0|1|0|NULL|" in run("retract", "1.csv")


def test_generic_csv_ingest_and_snapshot_build_scd2_history(run, tmp_path):
    for free_count in ("3", "4"):
        row = {"Dock": "1", "Free": free_count}
        write_csv(tmp_path / "docks" / f"{free_count}.csv", [row], row)
        run("ingest-csv", tmp_path / "docks", "docks", "dock", "--greatest", "free")
        run("snapshot", "docks", "dock")
    versions = run(
        "sql", "SELECT free, scd_is_current FROM docks_snapshot ORDER BY free"
    )
    assert "|3|false|\n|4|true|" in versions


def test_lists_all_queries_with_descriptions(capsys):
    run_query([])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ("snapshot TRIPS starttime,bikeid --start soon", "--start"),
        ("snapshot TRIPS bikeid", "The key of TRIPS is"),
        ("report --by colour", "invalid choice"),
        ("report", "Gold has never been released"),
    ],
)
def test_invalid_usage_exits_with_error_message(tmp_path, capsys, arguments, message):
    with pytest.raises(SystemExit):
        main([str(tmp_path), *arguments.split()])
    assert message in capsys.readouterr().err
