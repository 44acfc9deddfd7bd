"""Tests for per-entity watermarks, using hand-computed boundary cases."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from spokehouse.operators import watermarks
from tests.support import parse_timestamp, collect_sorted_tuples

DAY = date(2020, 1, 31)
MOMENT = parse_timestamp("2020-05-17 14:30")
STORED = parse_timestamp("2020-06-01")
NOW = parse_timestamp("2020-07-01")
SCHEMA = "name string, time timestamp_ntz"


@pytest.fixture
def marks(frame):
    rows = [
        ("daily", DAY, MOMENT, " day "),
        ("hourly", DAY, MOMENT, "HOUR"),
        ("no date", None, MOMENT, "DAY"),
        ("no unit", DAY, MOMENT, None),
        ("odd unit", DAY, MOMENT, "MINUTE"),
    ]
    return frame(watermarks.WATERMARK_SCHEMA, [(*row, STORED) for row in rows])


def test_apply_watermarks_excludes_rows_at_watermark(frame, marks):
    expected = {
        "daily": parse_timestamp("2020-01-31"),
        "hourly": MOMENT,
        "no date": watermarks.DEFAULT_WATERMARK,
        "no unit": MOMENT,
        "unknown": watermarks.DEFAULT_WATERMARK,
    }
    rows_after_watermark = [
        (name, watermark.replace(microsecond=1)) for name, watermark in expected.items()
    ]
    source_df = frame(SCHEMA, [*expected.items(), *rows_after_watermark])
    filtered_df = watermarks.apply_watermarks(source_df, marks, F.col("name"), "time")
    assert collect_sorted_tuples(filtered_df) == [
        (name, time, expected[name]) for name, time in rows_after_watermark
    ]


def test_upsert_can_rewind_watermark_but_ignores_nulls(frame, marks):
    source_df = frame(
        SCHEMA, [("daily", parse_timestamp("2019-01-01")), ("hourly", None)]
    )
    updated_df = watermarks.upsert_watermarks(
        marks, source_df, F.col("name"), "time", NOW
    )
    assert collect_sorted_tuples(updated_df) == [
        ("daily", None, parse_timestamp("2019-01-01"), "SECOND", NOW),
        *collect_sorted_tuples(marks)[1:],
    ]


def test_increment_advances_only_column_matching_unit(marks):
    incremented_df = watermarks.increment_watermarks(marks, marks, NOW).drop(
        "increment_unit"
    )
    assert collect_sorted_tuples(incremented_df) == [
        ("daily", date(2020, 2, 1), MOMENT, NOW, "advanced"),
        ("hourly", DAY, parse_timestamp("2020-05-17 15:30"), NOW, "advanced"),
        ("no date", None, MOMENT, STORED, "mismatch"),
        ("no unit", DAY, MOMENT, STORED, "not_found"),
        ("odd unit", DAY, MOMENT, STORED, "mismatch"),
    ]
