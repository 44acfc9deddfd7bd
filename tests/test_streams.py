"""Verify that streaming output is unaffected by arrival order and replayed micro-batches."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from spokehouse.plans.feeds import TRIPS
from spokehouse.queries.export import Export
from spokehouse.queries.statements import statement
from spokehouse.queries.streams import feed
from spokehouse.sources.replay import TableReplay, assign_deliveries_by_file
from spokehouse.streaming import activity, alerts, layers, sinks
from tests.support import reading, stop, trip, collect_sorted_tuples, write_csv

STREAMS = {
    "stream_trip_history": (
        layers.keep_trip_versions,
        ["bronze_trips"],
        layers.trip_versions,
    ),
    "stream_dim_weather": (
        layers.keep_dim_weather,
        ["weather_feed"],
        lambda w: w.dim_weather,
    ),
    "stream_fact_trips": (
        layers.keep_fact_trips,
        ["bronze_trips"],
        lambda w: w.fact_trips,
    ),
    "stream_hourly_departures": (
        activity.count_departures,
        ["bronze_trips"],
        activity.hourly_departures,
    ),
    "stream_trip_weather_join": (
        activity.pair_trips_with_weather,
        ["bronze_trips", "weather_feed"],
        activity.trip_weather_pairs,
    ),
    "stream_bike_watermarks": (
        activity.track_bike_marks,
        ["bronze_trips"],
        activity.bike_marks,
    ),
    "stream_overdue_steps": (alerts.watch_steps, ["meta_execution_log"], None),
}


@pytest.fixture
def second_batch_is_lost_once(monkeypatch):
    """Fail a stream once, after its second micro-batch is written but before Spark commits it."""
    batch_ids_to_fail = [1]

    def flaky_for_each_batch(warehouse, name, stream_df, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id in batch_ids_to_fail:
                batch_ids_to_fail.remove(batch_id)
                stop()

        return sinks.for_each_batch(warehouse, name, stream_df, process_then_fail)

    for module in (activity, alerts, layers):
        monkeypatch.setattr(module, "for_each_batch", flaky_for_each_batch)


@pytest.mark.usefixtures("second_batch_is_lost_once")
def test_late_file_does_not_overwrite_rows_with_greater_filename(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    start_time = "2019-01-01 10:00:00"
    write_csv(landing_dir / "2.csv", [trip(start_time, tripduration="2")])
    sinks.process_available_input(
        layers.upsert_bronze_trip_stream(warehouse, landing_dir)
    )
    late_trips = [trip(start_time, tripduration="9"), trip(start_time, "2"), trip(None)]
    write_csv(landing_dir / "late" / "1.csv", late_trips)
    os.utime(landing_dir / "late" / "1.csv", (1e9, 1e9))
    with pytest.raises(StreamingQueryException):
        sinks.process_available_input(
            layers.upsert_bronze_trip_stream(warehouse, landing_dir)
        )
    sinks.process_available_input(
        layers.upsert_bronze_trip_stream(warehouse, landing_dir)
    )
    bronze_df = warehouse.bronze(TRIPS).read()
    assert collect_sorted_tuples(bronze_df, "bikeid", "tripduration") == [
        ("1", "2"),
        ("2", "600"),
    ]
    assert collect_sorted_tuples(
        warehouse.quarantine("trip_files").read(), "reject_reason"
    ) == [("null_key",)]


@pytest.mark.parametrize(
    ("job", "state"),
    [
        (activity.count_departures, "hourly_departures"),
        (activity.pair_trips_with_weather, "trip_weather_pairs"),
        (layers.keep_fact_trips, "fact_trips"),
    ],
)
def test_single_row_batch_on_large_partition_writes_one_state_row(
    warehouse, raw, exports, tmp_path, job, state
):
    start_time = "2019-01-01 10:00:00"
    export = Export(warehouse.spark, exports["empty"])
    initial_trips = [trip(start_time, str(bike_id)) for bike_id in range(2000)]
    trips_df = raw(*initial_trips, trip(start_time, "9999", meta_filename="b.csv"))
    replays = [
        TableReplay(
            trips_df,
            assign_deliveries_by_file(trips_df, "meta_filename", 2),
            str(tmp_path / "trips"),
        )
    ]
    if job is activity.pair_trips_with_weather:
        replays.append(
            TableReplay(raw(reading(start_time)), F.lit(1), str(tmp_path / "readings"))
        )
    if job is layers.keep_fact_trips:
        export.store_dimensions(warehouse)
    state_table = feed(job, warehouse, *replays).table(f"streams/{state}/seen")
    added_files = set(state_table.read().inputFiles()) - set(
        state_table.read(version=1).inputFiles()
    )
    assert warehouse.spark.read.parquet(*added_files).count() == 1


def test_bike_watermarks_reject_out_of_order_files(warehouse, raw, tmp_path):
    trips_df = raw(
        *(
            trip("2019-01-01 10:00:00", meta_filename=name)
            for name in ("a.csv", "b.csv")
        )
    )
    reversed_replay = TableReplay(
        trips_df,
        9 - assign_deliveries_by_file(trips_df, "meta_filename", 2),
        str(tmp_path / "inbox"),
    )
    with pytest.raises(StreamingQueryException, match="name order"):
        feed(activity.track_bike_marks, warehouse, reversed_replay)
