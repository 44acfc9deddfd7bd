"""Tests for physical plan properties that determine scalability on a cluster."""

import re

import pytest
from pyspark.sql import functions as F

from spokehouse.operators.cleaning import deduplicate_by_key
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.matching import temporal_match
from spokehouse.plans.mart import MATCH_TOLERANCE
from spokehouse.queries import (
    control,
    dashboard,
    history,
    previews,
    staging,
    stations,
    weather,
)
from tests.support import get_final_plan


@pytest.fixture
def as_on_a_cluster(setting):
    """Simulate cluster scale by disabling automatic broadcast joins and lowering AQE skew thresholds."""
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    setting("spark.sql.shuffle.partitions", 64)


@pytest.fixture
def hot_events(spark):
    """Return skewed events, a third of which share the same key and timestamp."""
    offset_expr = "IF(id % 3 = 0, 0, id % 86400) * INTERVAL 1 SECOND"
    return spark.range(0, 90_000, numPartitions=8).selectExpr(
        "sha1(string(id)) AS payload",
        "IF(id % 3 = 0, 0, id % 1000) AS key",
        f"TIMESTAMP_NTZ '2019-01-01 00:00:00' + {offset_expr} AS start",
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_lookup_on_aggregated_table_uses_skew_join(hot_events):
    assert "skew=true" in get_final_plan(
        lookup_join(hot_events, hot_events.groupBy("key").count(), ["key"])
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_temporal_match_joins_events_once_and_uses_skew_join(hot_events):
    readings_df = hot_events.select("key", F.col("start").alias("taken")).distinct()
    matched_df = temporal_match(
        hot_events, readings_df, ["key"], "start", "taken", MATCH_TOLERANCE
    )
    plan = get_final_plan(matched_df)
    (event_join_node,) = (
        line for line in plan.splitlines() if "Join" in line and "_slice" not in line
    )
    assert "skew=true" in event_join_node
    reading_window_nodes = [
        line for line in plan.splitlines() if "Window" in line and "_own#" in line
    ]
    assert reading_window_nodes and all(
        "_slice#" in line for line in reading_window_nodes
    )


@pytest.mark.parametrize(
    "query", [dashboard.measure_query, previews.affected_partitions]
)
def test_date_filter_is_pushed_below_deduplication_and_matching(spark, exports, query):
    plan = (
        query(spark, exports["sf0.001"])
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    plan_below_dedup = plan[plan.index("max(struct(scd_start_timestamp") :]
    plan_above_scan = plan_below_dedup[: plan_below_dedup.index("Relation")]
    assert re.search(r"Filter .*cast\(start_time#\d+ as date\) IN", plan_above_scan)


def test_deduplication_uses_partial_aggregation_before_single_shuffle(hot_events):
    plan = get_final_plan(deduplicate_by_key(hot_events, ["key"]))
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_max")


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "query",
    [
        control.apply_watermarks,
        control.daily_step_health,
        dashboard.dashboard_cross_filter,
        dashboard.star_join,
        history.detect_trip_changes,
        staging.stg_weather_per_city,
        stations.station_history,
        weather.nearest_weather_match,
        weather.weather_candidates,
        weather.weather_gaps,
    ],
)
def test_plan_has_no_broadcast_cartesian_join_single_partition_or_python_udf(
    spark, exports, query
):
    plan = (
        query(spark, exports["sf0.001"])._jdf.queryExecution().executedPlan().toString()
    )
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python|InPandas", plan)


def test_trips_by_age_does_not_scan_weather(spark, exports):
    files = dashboard.trips_by_age(spark, exports["sf0.001"]).inputFiles()
    assert [path.rpartition("/")[2] for path in files] == ["trips_snapshot.parquet"]


def test_trips_by_weather_scans_each_history_once_and_parses_key_once(spark, exports):
    plan = get_final_plan(dashboard.trips_by_weather(spark, exports["sf0.001"]))
    assert plan.count("FileScan") == plan.count("EqualTo(scd_is_current,true)") == 2
    assert plan.count("RLIKE(starttime") == 1


def test_unused_columns_are_pruned(spark, exports):
    plan = get_final_plan(stations.approx_active_bikes(spark, exports["sf0.001"]))
    assert "ReadSchema: struct<starttime:string,bikeid:string>" in plan
    plan = get_final_plan(dashboard.trips_trend(spark, exports["sf0.001"]))
    assert (
        "ReadSchema: struct<starttime:string,bikeid:string,scd_is_current:boolean>"
        in plan
    )
