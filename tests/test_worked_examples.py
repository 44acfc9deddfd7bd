"""Check query results against hand-computed values on synthetic boundary and tie cases."""

from datetime import date

import pytest

from spokehouse.queries import dashboard, history, ingestion, staging, stations, weather
from tests.awkward_export import write_export
from tests.support import parse_timestamp, reading, trip, collect_sorted_tuples

DAY = date(2019, 1, 31)
NEXT_DAY = date(2019, 2, 1)
PAST_THE_CALENDAR = date(2020, 2, 1)
COORDINATES = 41, -74

# Inclusive bounds of the change metrics window, and the timestamps 1 ms outside them.
BEFORE = "2019-03-25 12:00:00.249"
FIRST = "2019-03-25 12:00:00.250"
LAST = "2019-04-24 12:00:00"
AFTER = "2019-04-24 12:00:00.001"


def version(row: dict, start: str = "2019-02-01", end: str | None = None) -> dict:
    validity = {
        "scd_start_timestamp": parse_timestamp(start),
        "scd_end_timestamp": end and parse_timestamp(end),
    }
    return {"scd_key": "key", **row, **validity, "scd_is_current": end is None}


@pytest.fixture(scope="module")
def riding(spark, tmp_path_factory):
    """Return a query runner over six trips and their weather readings.

    Three trips start close to a reading, one is far from any, and two have no matching reading.
    """
    stop_time = f"{DAY} 23:59:59"
    trips = [
        trip(f"{DAY} 08:31:00", "1", stoptime=stop_time),
        trip(f"{DAY} 08:31:00.001", "2", stoptime=stop_time, gender="1"),
        trip(
            f"{DAY} 12:00:00",
            "3",
            stoptime=stop_time,
            end_station_id="9",
            tripduration="300",
        ),
        trip(f"{DAY} 13:29:00", "4", stoptime=f"{NEXT_DAY} 00:00:00", tripduration=None)
        | {"start_station_id": "9", "end_station_id": "72"},
        trip(f"{NEXT_DAY} 00:00:00", "5", stoptime=stop_time, end_station_id=None),
        trip(f"{PAST_THE_CALENDAR} 00:00:00", "6", end_station_id="72"),
    ]
    readings = [
        reading(f"{DAY} 08:00:00", metadata_file_row_number="10"),
        reading(
            f"{DAY} 08:00:00",
            metadata_file_row_number="9",
            city_id="2",
            weather_main="Snow",
        ),
        reading(f"{DAY} 09:02:00", weather_main="Clear"),
        reading(f"{DAY} 09:40:00", weather_main="Snow"),
        reading(f"{DAY} 10:42:00.001"),
        reading(f"{DAY} 14:00:00"),
    ]
    tables = {"trips_snapshot": trips, "weather_snapshot": readings}
    snapshot_tables = {name: list(map(version, rows)) for name, rows in tables.items()}
    export_dir = str(write_export(tmp_path_factory.mktemp("riding"), snapshot_tables))
    return lambda query: query(spark, export_dir)


@pytest.fixture(scope="module")
def layers(spark, tmp_path_factory):
    """Return a query runner over two bronze source files and an SCD Type 2 snapshot.

    The snapshot has one key with a valid history and two with integrity violations.
    """
    second_file_rows = [
        trip(FIRST, tripduration="5"),
        trip(LAST),
        trip(LAST),
        trip("soon"),
    ]
    bronze_rows = [trip(BEFORE), trip(FIRST), trip(None)]
    bronze_rows += [row | {"meta_filename": "b.csv"} for row in second_file_rows]
    snapshot_rows = [
        version(trip(BEFORE), "2019-02-19"),
        version(
            trip(FIRST, tripduration="1", gender=None, usertype=""), end="2019-02-19"
        ),
        version(trip(FIRST), "2019-02-19 00:00:00.000001"),
        version(trip(AFTER, tripduration="7"), end="2019-02-20"),
        *(
            version(trip(AFTER, tripduration=n, birth_year=None), "2019-02-10")
            for n in "799"
        ),
        version(trip(None)),
    ]
    tables = {"bronze_trips": bronze_rows, "trips_snapshot": snapshot_rows}
    export_dir = str(write_export(tmp_path_factory.mktemp("layers"), tables))
    return lambda query: query(spark, export_dir)


def test_rows_per_file(layers):
    assert collect_sorted_tuples(layers(ingestion.rows_per_file)) == [
        ("a.csv", 3, 1, 2, 1, parse_timestamp(BEFORE), parse_timestamp(FIRST)),
        ("b.csv", 4, 0, 3, 0, parse_timestamp(FIRST), parse_timestamp(LAST)),
    ]


def test_change_metrics_window_bounds_are_inclusive(layers):
    assert collect_sorted_tuples(layers(history.change_metrics)) == [
        ("after", 4, 0, 0, 0, 1),
        ("before", 1, 0, 0, 1, 0),
        ("inside", 2, 1, 1, 0, 0),
        ("unreadable", 1, 1, 0, 0, 0),
    ]


def test_reconcile_layers_uses_millisecond_precision(layers):
    assert collect_sorted_tuples(layers(history.reconcile_layers)) == [
        (None, 2, 1, 1, 0, 0, 0, 0),
        (date(2019, 3, 25), 3, 3, 2, 2, 2, 0, 0),
        (date(2019, 4, 24), 2, 4, 3, 1, 1, 1, 1),
    ]


def test_snapshot_as_of_is_start_inclusive_and_end_exclusive(layers):
    as_of_df = layers(history.snapshot_as_of)
    assert collect_sorted_tuples(as_of_df, "starttime", "tripduration") == [
        (BEFORE, "600"),
        (AFTER, "9"),
    ]


def test_integrity_flags_microsecond_gap_and_excludes_duplicates_from_overlaps(layers):
    assert collect_sorted_tuples(layers(history.snapshot_integrity)) == [
        (FIRST, "1", 2, 1, 0, 0, 0, 1),
        (AFTER, "1", 3, 2, 1, 0, 2, 0),
    ]


def test_column_changes_break_ties_by_max_row_and_distinguish_empty_from_null(layers):
    changes_df = layers(history.version_column_changes)
    assert changes_df.count() == 14
    assert collect_sorted_tuples(changes_df.filter("unchanged != 2")) == [
        ("birth_year", 0, 1, 0, 1),
        ("gender", 1, 0, 0, 1),
        ("tripduration", 0, 0, 2, 0),
        ("usertype", 0, 0, 1, 1),
    ]


def test_deduplication_by_timestamp_keeps_highest_row_number(riding):
    same_timestamp_df = riding(staging.stg_weather_per_city).filter(
        "hour(time_readable) = 8"
    )
    assert collect_sorted_tuples(same_timestamp_df, "city_id", "lost_by_time_key") == [
        (1, False),
        (2, True),
    ]


def test_weather_gaps_exceed_62_minutes_and_trips_within_31_minutes_are_covered(riding):
    assert collect_sorted_tuples(riding(weather.weather_gaps)) == [
        (
            *COORDINATES,
            parse_timestamp(f"{DAY} 09:40"),
            parse_timestamp(f"{DAY} 10:42:00.001"),
            0,
        ),
        (
            *COORDINATES,
            parse_timestamp(f"{DAY} 10:42:00.001"),
            parse_timestamp(f"{DAY} 14:00"),
            1,
        ),
    ]


def test_match_coverage(riding):
    assert collect_sorted_tuples(riding(weather.weather_match_coverage)) == [
        (*COORDINATES, DAY, 5, 3, 1, 0),
        (*COORDINATES, NEXT_DAY, 0, 0, 0, 1),
        (*COORDINATES, PAST_THE_CALENDAR, 0, 0, 0, 1),
    ]


def test_hourly_demand_uses_earliest_reading_per_hour(riding):
    assert collect_sorted_tuples(riding(weather.demand_per_weather_hour)) == [
        (*COORDINATES, "Clear", 1, 0, 0.0),
        (*COORDINATES, "Rain", 3, 2, 2 / 3),
    ]


def test_top_routes_break_ties_by_numeric_station_id(riding):
    assert collect_sorted_tuples(riding(weather.top_routes_by_weather)) == [
        (None, 1, 72, 72, 1, 600.0),
        ("Clear", 1, 72, 505, 1, 600.0),
        ("Rain", 1, 9, 72, 1, None),
        ("Rain", 2, 72, 9, 1, 300.0),
        ("Rain", 3, 72, 505, 1, 600.0),
    ]


def test_station_flow_counts_departures_by_start_date_and_arrivals_by_stop_date(riding):
    assert collect_sorted_tuples(riding(stations.station_daily_flow)) == [
        (9, DAY, 1, 1, 0, 0),
        (72, DAY, 3, 0, -3, -3),
        (72, NEXT_DAY, 1, 1, 0, -3),
        (72, PAST_THE_CALENDAR, 1, 0, -1, -4),
        (505, DAY, 0, 2, 2, 2),
    ]


def test_calendar_slicer_includes_all_months_and_excludes_out_of_range_trips(riding):
    trips_by_month = dict(
        collect_sorted_tuples(
            riding(dashboard.calendar_slicer), "sort_order", "total_trips"
        )
    )
    assert trips_by_month == dict.fromkeys(range(1, 26)) | {13: 4, 14: 1}


def test_cross_filter_returns_selected_and_total_trips_per_bar(riding):
    bars_df = (
        riding(dashboard.dashboard_cross_filter)
        .filter("chart = 'period_of_day'")
        .drop("chart")
    )
    assert bars_df.count() == 9
    assert collect_sorted_tuples(bars_df.filter("selected_trips != 0")) == [
        (None, "Night", 2, 2),
        ("Clear", "Morning", 1, 2),
        ("Rain", "Afternoon", 2, 2),
        ("Rain", "Morning", 1, 2),
    ]


def test_cube_distinguishes_null_weather_from_subtotals(riding):
    cells = collect_sorted_tuples(
        riding(dashboard.measure_cube),
        "grouped_by",
        "weather_main",
        "gender",
        "total_trips",
    )
    assert (
        len({cell[0] for cell in cells}) == 16
        and sum(cell[3] for cell in cells) == 16 * 6
    )
    assert [
        cell for cell in cells if cell[0] in ("", "gender", "weather_main,gender")
    ] == [
        ("", None, None, 6),
        ("gender", None, "Female", 5),
        ("gender", None, "Male", 1),
        ("weather_main,gender", None, "Female", 2),
        ("weather_main,gender", "Clear", "Male", 1),
        ("weather_main,gender", "Rain", "Female", 3),
    ]
