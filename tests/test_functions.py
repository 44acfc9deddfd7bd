"""Tests for column functions on edge cases with hand-computed expected values."""

from datetime import date
from decimal import Decimal

import pytest

from spokehouse.functions import geo, parsing, times
from spokehouse.functions.labels import Bands, sentence_case
from spokehouse.functions.names import parse_names
from spokehouse.plans import mart
from tests.support import parse_timestamp

# The malformed values are synthetic.
TIMESTAMP_CASES = {
    "2019-01-01 00:01:47.4016": parse_timestamp("2019-01-01 00:01:47.402"),
    "2019-01-01 00:01:47.4014999": parse_timestamp("2019-01-01 00:01:47.401"),
    " 2019-03-10T02:30:00.12Z ": parse_timestamp("2019-03-10 02:30:00.120"),
    "2019-12-31T23:59:59.9995Z": parse_timestamp("2020-01-01"),
    "1969-12-31 23:59:59.9994": parse_timestamp("1969-12-31 23:59:59.999"),
    "0001-01-01 00:00:00": parse_timestamp("0001-01-01"),
    **dict.fromkeys(
        ["9999-12-31 23:59:59.9995", "0000-01-01 00:00:00", "2019-02-29 00:00:00"]
    ),
    **dict.fromkeys(
        ["2019-01-01 24:00:00", "2019-01-01 00:00:60", "2019-01-01", "", None]
    ),
    **dict.fromkeys(["2019-01-01 00:00:00+01:00", "2019-01-01 00:00:00.12345678"]),
    "2019-01-01 00:00:00\n": None,
}
INVALID_NUMBER_CASES = dict.fromkeys(
    [None, "", " ", "NaN", "1e3", "7.", ".5", "1,5", "٣", "1\t", "1d"]
)

UNARY_FUNCTION_CASES = {
    "time": (parsing.read_time, "string", TIMESTAMP_CASES),
    "date": (
        parsing.read_date,
        "string",
        {text: ts and ts.date() for text, ts in TIMESTAMP_CASES.items()},
    ),
    "int": (
        parsing.read_int,
        "string",
        {
            " +7 ": 7,
            "-2147483648": -(2**31),
            "2147483648": None,
            "7.0": None,
            **INVALID_NUMBER_CASES,
        },
    ),
    "long": (
        parsing.read_long,
        "string",
        {"007": 7, str(2**63): None, **INVALID_NUMBER_CASES},
    ),
    "float id": (
        parsing.read_float_id,
        "string",
        {
            "72.0": 72,
            "72.9": 72,
            "-0.5": 0,
            f"{2**53 + 1}.0": 2**53 + 1,
            **INVALID_NUMBER_CASES,
        },
    ),
    "double": (
        parsing.read_double,
        "string",
        {" -3.5 ": -3.5, "9" * 400: None, **INVALID_NUMBER_CASES},
    ),
    "coordinate": (
        parsing.read_coordinate,
        "string",
        {
            "-0.0000005": Decimal("-0.000001"),
            "999.9999995": None,
            **INVALID_NUMBER_CASES,
        },
    ),
    "text": (
        parsing.read_text,
        "string",
        {"": None, " a ": " a ", "🚲" * 300: "🚲" * 255},
    ),
    "label": (
        parsing.read_label,
        "string",
        {"  ": None, " a ": " a", "a" + " " * 49 + "b": "a"},
    ),
    "sentence": (
        sentence_case,
        "string",
        {"light RAIN": "Light RAIN", "été": "Été", None: None},
    ),
    "minutes": (times.duration_minutes, "int", {659: 10, 660: 11, -59: 0, None: None}),
    "clock": (
        times.duration_clock,
        "int",
        {90061: "01:01:01", -45: "23:59:15", None: None},
    ),
    "hour": (
        times.hour_start,
        "timestamp_ntz",
        {parse_timestamp("2019-03-10 02:30"): parse_timestamp("2019-03-10 02:00")},
    ),
    "key": (
        times.second_key,
        "timestamp_ntz",
        {parse_timestamp("2019-03-10 02:30:01.9"): "20190310023001"},
    ),
    "date of key": (
        times.date_of_key,
        "string",
        {"20190310": date(2019, 3, 10), None: None},
    ),
    "bucket": (
        geo.geo_bucket,
        "decimal(9,6)",
        {Decimal("40.5"): 41, Decimal("-74.5"): -75},
    ),
    "period": (
        mart.PERIODS_OF_DAY.label,
        "int",
        {
            5: "Night",
            6: "Morning",
            12: "Afternoon",
            18: "Evening",
            21: "Night",
            None: "Night",
        },
    ),
    "duration band": (
        mart.DURATION_BANDS.label,
        "int",
        {
            10: "0-10 min",
            11: "11-20 min",
            50: "41-50 min",
            51: "50+",
            -1: "50+",
            None: "50+",
        },
    ),
    "age band": (
        mart.AGE_BANDS.label,
        "bigint",
        {
            -1: "Unknown",
            17: "0-17",
            18: "18-24",
            65: "65+",
            2**40: "65+",
            None: "Unknown",
        },
    ),
    "distance band": (
        mart.DISTANCE_BANDS.label,
        "double",
        {
            1000.0: "0-1 Km",
            1000.5: "5+",
            1001.0: "1-2 Km",
            5000.0: "4-5 Km",
            None: "5+",
        },
    ),
    "contiguous band": (
        mart.CONTIGUOUS_DISTANCE_BANDS.label,
        "double",
        {1000.0: "0-1 Km", 1000.5: "1-2 Km", 5000.5: "5+", None: "Unknown"},
    ),
    "quoted label": (
        Bands(((0, 1, "it's"),), "a\\").label,
        "int",
        {0: "it's", 2: "a\\"},
    ),
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("case", UNARY_FUNCTION_CASES)
def test_unary_column_function(frame, setting, case, ansi):
    function, data_type, expected = UNARY_FUNCTION_CASES[case]
    setting("spark.sql.ansi.enabled", ansi)
    df = frame(f"value {data_type}", zip(expected))
    assert dict(df.select("value", function("value")).collect()) == expected


@pytest.mark.parametrize(
    ("start", "end", "minutes", "millis"),
    [
        ("2019-01-01 10:00:59", "2019-01-01 10:01:00", 1, 1000),
        ("2019-01-02 00:00:00.0019", "2019-01-01 23:59:59", -1, -1001),
        ("2019-03-10 01:30:00", "2019-03-10 03:30:00", 120, 7_200_000),
    ],
)
def test_time_differences(frame, start, end, minutes, millis):
    df = frame(
        "a timestamp_ntz, b timestamp_ntz",
        [(parse_timestamp(start), parse_timestamp(end))],
    )
    actual = df.select(
        times.minute_diff("a", "b"), times.millis_between("a", "b")
    ).first()
    assert tuple(actual) == (minutes, millis)


@pytest.mark.parametrize(
    ("end", "meters"),
    [
        ((40.76, -73.98), pytest.approx(1394.96, rel=1e-5)),
        ((-40.75, 106.01), pytest.approx(20_015_086.8, rel=1e-5)),
        ((40.75, -73.99), 0),
        ((None, 0.0), None),
    ],
)
def test_great_circle_distance(frame, end, meters):
    points_df = frame("a double, b double, c double, d double", [(40.75, -73.99, *end)])
    assert points_df.select(geo.great_circle_distance(*"abcd")).first()[0] == meters


def test_wkt_point_with_missing_coordinate(frame):
    point_df = frame("x string, y string", [("-74.0", None)])
    wkt_df = point_df.select(
        geo.wkt_point("x", "y"), geo.wkt_point("x", "y", allow_missing=True)
    )
    assert tuple(wkt_df.first()) == (None, "POINT(-74.0 )")


def test_job_parameter_parsing():
    assert parse_names(" time readable,, bikeid ") == ["time_readable", "bikeid"]
    assert times.parse_moment("2019-01-31T00:00:00.25Z") == parse_timestamp(
        "2019-01-31 00:00:00.250"
    )
    with pytest.raises(ValueError, match="Cannot read"):
        times.parse_moment("last Tuesday")
