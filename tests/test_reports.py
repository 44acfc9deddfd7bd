"""Tests for the reporting model, using a small hand-built star schema."""

import pytest

from spokehouse.plans import reports
from spokehouse.plans.calendar import Calendar
from spokehouse.plans.mart import enrich_readings
from spokehouse.plans.staging import typed_weather
from tests.support import reading, collect_sorted_tuples


@pytest.fixture(scope="module")
def model(spark, frame, raw):
    fact_df = frame(
        "dim_date_id_trip string, scd_dim_weather_id string, trip_count bigint,"
        " trip_distance_sum_km double",
        [
            ("20190228", "1_20190228100000", 2, 1_537_599.0),
            ("20190401", None, 1, 1.0),
            (None, "no such reading", 1, None),
        ],
    )
    same_second_readings_df = raw(
        reading("2019-02-28 10:00:00.9", weather_main="Snow", humidity="80"),
        reading("2019-02-28 10:00:00.1", weather_main="Rain"),
    )
    weather_df = enrich_readings(typed_weather(same_second_readings_df))
    return reports.build_gold_model(fact_df, Calendar().rows(spark), weather_df)


def test_join_uses_earliest_reading_per_id_and_keeps_unmatched_facts(model):
    joined_df = model.join(["month", "weather_main", "humidity"])
    assert collect_sorted_tuples(joined_df, "month", "weather_main", "humidity") == [
        (None, None, None),
        (2, "Rain", None),
        (4, None, None),
    ]


def test_moon_round_trips_are_recomputed_per_drill_level(model):
    drilldown_df = reports.compute_drilldown(model, {"year": [2019]}).filter(
        "drill_level != 'month'"
    )
    assert collect_sorted_tuples(
        drilldown_df, "drill_level", "quarter", "moon_round_trips"
    ) == [
        ("quarter", 1, 1),
        ("quarter", 2, 0),
        ("total", None, 2),
        ("year", None, 2),
    ]


def test_chart_results_are_sorted(model):
    months = [row.month_name for row in reports.compute_monthly_trend(model).collect()]
    assert months == [None, "February", "April"]
    tied_rows = [
        tuple(row) for row in reports.compute_breakdown(model, "weather_main").collect()
    ]
    assert tied_rows == [(None, 2, 1), ("Rain", 2, 2)]


def test_query_rejects_unknown_measure(model):
    with pytest.raises(ValueError, match="Choose measures"):
        model.query(["total_smiles"])
