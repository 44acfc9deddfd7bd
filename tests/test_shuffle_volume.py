"""Verify that loads shuffle changed rows rather than whole tables, even with auto-broadcast off."""

import pytest
from pyspark.sql import functions as F

from spokehouse.jobs import deploy, gold, ingest, repair
from spokehouse.jobs.runs import Run
from spokehouse.jobs.snapshot import snapshot_feed
from spokehouse.operators import history, history_repair, joins, merging
from spokehouse.plans import mart, staging, weather
from spokehouse.plans.feeds import TRIPS
from spokehouse.queries.export import Export
from spokehouse.queries.gold import FaultInjectingWarehouse, SimulatedRefreshFailure
from spokehouse.queries.previews import scd2_apply
from spokehouse.queries.streams import feed
from spokehouse.session import checkpoint
from spokehouse.sources.replay import (
    TableReplay,
    export_csv,
    assign_deliveries_out_of_order,
)
from spokehouse.streaming import layers
from tests.support import (
    parse_timestamp,
    reading,
    measure_shuffle_bytes,
    spilled_bytes,
    stop,
    trip,
    collect_sorted_tuples,
    write_csv,
)

ROW_COUNT = 8000


@pytest.fixture(autouse=True)
def nothing_is_small(setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(scope="module")
def trips(spark):
    """Generate one day of synthetic raw trips, each with a unique bike ID."""
    columns = {name: F.lit(value).cast("string") for name, value in trip(None).items()}
    start_time_expr = "TIMESTAMP_NTZ '2019-01-01 00:00:00' + id * INTERVAL 10 SECOND"
    columns |= {
        "starttime": F.expr(f"string({start_time_expr})"),
        "bikeid": F.expr("string(id)"),
        "tripduration": F.expr("string(id * 7 % 2000)"),
        "start_station_name": F.expr("left(md5(string(id % 97)), 5 + id % 97 % 20)"),
        "end_station_name": F.expr("left(md5(string(id % 89)), 5 + id % 89 % 20)"),
    }
    return checkpoint(
        spark.range(ROW_COUNT, numPartitions=1).withColumns(columns).drop("id")
    )


@pytest.fixture(scope="module")
def passes(spark, trips):
    """Provide a function that runs an action and returns its result and shuffle ratio.

    The ratio is the action's shuffle bytes divided by those of one full shuffle of ``trips``.
    """
    _, baseline_bytes = measure_shuffle_bytes(
        spark, lambda: checkpoint(trips.repartition("bikeid"))
    )

    def measure_shuffle_ratio(action, *args, **kwargs):
        result, shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: action(*args, **kwargs)
        )
        return result, shuffle_bytes / baseline_bytes

    return measure_shuffle_ratio


def test_partitioned_write_shuffles_compact_rows(warehouse, trips, passes):
    _, shuffle_ratio = passes(warehouse.bronze(TRIPS).overwrite, trips)
    assert shuffle_ratio < 0.8
    assert collect_sorted_tuples(
        warehouse.bronze(TRIPS).read()
    ) == collect_sorted_tuples(trips)


def test_fact_stream_shuffles_raw_rows_only_on_write(
    warehouse, exports, trips, passes, tmp_path
):
    Export(warehouse.spark, exports["empty"]).store_dimensions(warehouse)
    replay = TableReplay(
        trips, assign_deliveries_out_of_order(trips, 2), str(tmp_path / "inbox")
    )
    _, shuffle_ratio = passes(feed, layers.keep_fact_trips, warehouse, replay)
    assert shuffle_ratio < 2.5
    assert warehouse.fact_trips.read().agg(F.sum("trip_count")).first()[0] == ROW_COUNT


@pytest.fixture(scope="module")
def versions(trips):
    return checkpoint(
        history.create_current_versions(
            trips, TRIPS.keys, parse_timestamp("2019-02-01")
        )
    )


def test_rebuild_fact_days_does_not_shuffle_raw_trips(
    warehouse, exports, versions, passes
):
    Export(warehouse.spark, exports["empty"]).store_dimensions(warehouse)
    warehouse.history(TRIPS).overwrite(versions)
    _, shuffle_ratio = passes(
        gold.rebuild_fact_days, warehouse, [parse_timestamp("2019-01-01").date()]
    )
    assert shuffle_ratio < 1
    assert warehouse.fact_trips.read().agg(F.sum("trip_count")).first()[0] == ROW_COUNT


def test_only_locations_and_dates_with_changed_readings_are_rematched(raw):
    existing_readings = [reading("2019-01-01 10:00:00"), reading("2019-01-02 10:00:00")]
    late_reading = reading("2019-01-02 09:00:00", city_latitude="50")
    typed_dfs = map(
        staging.typed_weather,
        (raw(*existing_readings), raw(*existing_readings, late_reading)),
    )
    old_df, new_df = map(mart.weather_dimension, typed_dfs)
    assert collect_sorted_tuples(weather.find_changed_locations(old_df, new_df)) == [
        (50, -74, parse_timestamp("2019-01-02").date())
    ]


@pytest.fixture(scope="module")
def corrections(trips):
    """Return ten of the trips, redelivered in a later file."""
    return checkpoint(
        trips.filter("length(bikeid) = 1").withColumn("meta_filename", F.lit("b.csv"))
    )


def test_merge_does_not_shuffle_unaffected_keys(trips, corrections, passes):
    merged_df = merging.merge_by_key(trips, corrections, TRIPS.keys, TRIPS.latest)
    result_df, shuffle_ratio = passes(checkpoint, merged_df)
    assert shuffle_ratio < 0.3
    assert collect_sorted_tuples(result_df.groupBy("meta_filename").count()) == [
        ("a.csv", ROW_COUNT - 10),
        ("b.csv", 10),
    ]


def test_change_detection_shuffles_compact_rows_on_both_sides(
    trips, versions, corrections, passes
):
    source_df = TRIPS.latest(trips.union(corrections))
    result_df, shuffle_ratio = passes(
        checkpoint,
        history.get_pending_changes(source_df, versions, TRIPS.grouping_keys),
    )
    assert shuffle_ratio < 2.2
    assert collect_sorted_tuples(result_df, "change_type") == [("changed",)] * 10


def test_finding_stale_dates_does_not_shuffle_raw_trips(
    warehouse, exports, versions, passes
):
    warehouse.history(TRIPS).overwrite(versions)
    loaded_df = staging.staged_trips(versions.filter("bikeid != '0'"))
    Export(warehouse.spark, exports["empty"]).store_gold(warehouse, loaded_df)
    result_df, shuffle_ratio = passes(checkpoint, repair.stale_dates(warehouse))
    assert shuffle_ratio < 1
    assert collect_sorted_tuples(result_df) == [
        ("20190101", ROW_COUNT - 1, ROW_COUNT, 1)
    ]


def test_version_numbering_shuffles_only_redelivered_trips(
    warehouse, trips, corrections, passes, tmp_path
):
    replay = TableReplay(trips.union(corrections), F.lit(1), str(tmp_path / "inbox"))
    _, shuffle_ratio = passes(feed, layers.keep_trip_versions, warehouse, replay)
    assert shuffle_ratio < 1.5
    counts_df = (
        layers.trip_versions(warehouse)
        .read()
        .groupBy("version_no", "scd_is_current")
        .count()
    )
    assert collect_sorted_tuples(counts_df) == [
        (1, False, 10),
        (1, True, ROW_COUNT - 10),
        (2, True, 10),
    ]


def test_initial_snapshot_shuffles_rows_only_on_write(warehouse, trips, passes):
    warehouse.bronze(TRIPS).overwrite(trips)
    changes, shuffle_ratio = passes(snapshot_feed, warehouse, Run(), TRIPS)
    assert shuffle_ratio < 1.3
    assert changes.total("new") == ROW_COUNT


def test_csv_export_shuffles_compact_rows(trips, passes, tmp_path):
    output_dir, shuffle_ratio = passes(
        export_csv, trips, "meta_filename", str(tmp_path / "csv")
    )
    assert shuffle_ratio < 0.8
    assert trips.sparkSession.read.csv(output_dir, header=True).count() == ROW_COUNT


def test_restart_after_fact_load_only_advances_watermark(spark, exports, monkeypatch):
    export = Export(spark, exports["awkward"])
    run = Run()
    warehouse = export.warehouse("trips_snapshot", "weather_snapshot")
    deploy.publish_calendar(warehouse)
    with pytest.raises(SimulatedRefreshFailure):
        gold.load_data_mart(FaultInjectingWarehouse(spark, warehouse.root), run)
    monkeypatch.setattr(gold, "load_weather", stop)
    monkeypatch.setattr(gold, "quarantine_unstageable", stop)
    gold.load_data_mart(warehouse, run)
    max_start_time = warehouse.gold().fact_trips.agg(F.max("max_start_time")).first()[0]
    assert warehouse.mark(gold.FACT_TRIPS_WATERMARK) == max_start_time


def test_upsert_does_not_shuffle_unaffected_keys(trips, corrections, passes):
    result_df, shuffle_ratio = passes(
        checkpoint, merging.upsert_by_key(trips, corrections, TRIPS.keys)
    )
    assert shuffle_ratio < 0.3
    assert collect_sorted_tuples(result_df.groupBy("meta_filename").count()) == [
        ("a.csv", ROW_COUNT - 10),
        ("b.csv", 10),
    ]


def test_restoring_versions_does_not_shuffle_unaffected_keys(versions, passes):
    closed_df = versions.withColumn("scd_is_current", F.lit(False))
    removed_df = versions.filter("length(bikeid) = 1")
    to_restore_df = history_repair.find_versions_to_restore(
        closed_df, removed_df, TRIPS.keys
    )
    to_restore_df, lookup_shuffle_ratio = passes(checkpoint, to_restore_df)
    result_df, reopen_shuffle_ratio = passes(
        checkpoint, history_repair.reopen_versions(closed_df, to_restore_df, TRIPS.keys)
    )
    assert lookup_shuffle_ratio + reopen_shuffle_ratio < 0.3
    assert collect_sorted_tuples(result_df.groupBy("scd_is_current").count()) == [
        (False, ROW_COUNT - 10),
        (True, 10),
    ]


def test_closing_versions_does_not_shuffle_unaffected_keys(
    versions, corrections, passes
):
    changes_df = corrections.withColumn("change_type", F.lit("changed"))
    updated_df = history.apply_changes(
        versions, changes_df, TRIPS.keys, parse_timestamp("2019-03-01")
    )
    result_df, shuffle_ratio = passes(checkpoint, updated_df)
    assert shuffle_ratio < 0.3
    assert collect_sorted_tuples(result_df.groupBy("scd_is_current").count()) == [
        (False, 10),
        (True, ROW_COUNT),
    ]


def test_dropping_missing_keys_does_not_shuffle_full_rows(
    warehouse, trips, versions, passes
):
    warehouse.bronze(TRIPS).overwrite(trips.filter("length(bikeid) > 1"))
    warehouse.history(TRIPS).overwrite(versions)
    changes, shuffle_ratio = passes(
        snapshot_feed, warehouse, Run(), TRIPS, drop_missing=True
    )
    assert shuffle_ratio < 3.2
    assert (changes.total("missing"), warehouse.history(TRIPS).read().count()) == (
        10,
        ROW_COUNT - 10,
    )


def test_get_new_rows_shuffles_batch_once(trips, corrections, passes):
    existing_df = trips.withColumn("meta_filename", F.lit("b.csv"))
    batch_df = trips.union(corrections).union(trips.filter("bikeid = '0'"))
    result_df, shuffle_ratio = passes(
        checkpoint, merging.get_new_rows(batch_df, existing_df)
    )
    assert shuffle_ratio < 1.8
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(trips)


def test_audited_load_shuffles_existing_rows_only_on_write(
    warehouse, trips, passes, tmp_path
):
    _, write_shuffle_ratio = passes(warehouse.bronze(TRIPS).overwrite, trips)
    run, landing_dir = Run(), tmp_path / "landing"
    write_csv(
        landing_dir / "b.csv",
        [trip("2019-01-01 00:00:00", bike_id) for bike_id in ("0", "1")],
    )
    _, shuffle_ratio = passes(ingest.ingest_trips, warehouse, str(landing_dir), run)
    assert shuffle_ratio < write_shuffle_ratio + 0.1
    assert collect_sorted_tuples(
        ingest.get_audit_entries(warehouse, run), "updated_keys", "inserted_keys"
    ) == [(1, 1)]


def test_partial_snapshot_compares_only_source_keys(warehouse, trips, versions, passes):
    warehouse.bronze(TRIPS).overwrite(trips.filter("length(bikeid) = 1"))
    warehouse.history(TRIPS).overwrite(versions)
    changes, shuffle_ratio = passes(snapshot_feed, warehouse, Run(), TRIPS)
    assert shuffle_ratio < 0.3
    assert not changes.counts


def test_update_shuffles_history_only_for_change_detection(
    trips, versions, corrections, passes
):
    def run_update():
        source_df = TRIPS.latest(trips.union(corrections))
        return checkpoint(
            history.update_history(
                versions, source_df, TRIPS.keys, parse_timestamp("2019-03-01")
            )
        )

    result_df, shuffle_ratio = passes(run_update)
    assert shuffle_ratio < 2.4
    assert collect_sorted_tuples(result_df.groupBy("scd_is_current").count()) == [
        (False, 10),
        (True, ROW_COUNT),
    ]


@pytest.fixture
def little_memory(spark, setting, monkeypatch):
    """Force sorts to spill above a quarter of the trips and set too few shuffle partitions."""
    setting("spark.sql.shuffle.partitions", 2)
    monkeypatch.setattr(joins, "_ROWS_PER_TASK", ROW_COUNT // 4, raising=False)
    conf = spark.sparkContext._jsc.sc().env().conf()
    spill_threshold_key = "spark.shuffle.spill.numElementsForceSpillThreshold"
    conf.set(spill_threshold_key, str(ROW_COUNT // 4))
    yield
    conf.remove(spill_threshold_key)


def test_full_snapshot_does_not_spill(warehouse, trips, versions, request):
    missing_df = versions.filter("length(bikeid) = 1").withColumn(
        "starttime", F.lit("unreadable")
    )
    warehouse.bronze(TRIPS).overwrite(trips)
    warehouse.history(TRIPS).overwrite(versions.union(missing_df).union(missing_df))
    request.getfixturevalue("little_memory")
    changes, spill_size = spilled_bytes(
        warehouse.spark,
        lambda: snapshot_feed(warehouse, Run(), TRIPS, drop_missing=True),
    )
    assert spill_size == 0
    assert changes.counts == {(None, "missing"): 10}
    assert collect_sorted_tuples(
        warehouse.history(TRIPS).read()
    ) == collect_sorted_tuples(versions)


def test_dry_run_shuffles_each_side_once_without_spilling(
    spark, trips, versions, corrections, passes, tmp_path, request
):
    trips.union(corrections).write.parquet(str(tmp_path / "bronze_trips.parquet"))
    versions.write.parquet(str(tmp_path / "trips_snapshot.parquet"))
    request.getfixturevalue("little_memory")
    (result_df, spill_size), shuffle_ratio = passes(
        spilled_bytes, spark, lambda: checkpoint(scd2_apply(spark, str(tmp_path)))
    )
    assert spill_size == 0
    assert shuffle_ratio < 1.8
    assert collect_sorted_tuples(
        result_df.groupBy("meta_filename", "scd_is_current").count()
    ) == [
        ("a.csv", False, 10),
        ("a.csv", True, ROW_COUNT - 10),
        ("b.csv", True, 10),
    ]
