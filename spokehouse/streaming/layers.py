"""Streaming jobs that load bronze, trip history, the weather dimension and the trip fact table."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spokehouse.functions.parsing import read_time
from spokehouse.functions.times import timestamp_ntz_literal
from spokehouse.jobs.files import FILES_PER_BATCH, get_valid_records, quarantine_records
from spokehouse.jobs.gold import rebuild_fact_days
from spokehouse.jobs.ingest import TRIP_QUARANTINE, get_trip_landing
from spokehouse.jobs.warehouse import Warehouse
from spokehouse.operators.cleaning import deduplicate_by_key
from spokehouse.operators.sieve import split_duplicate_candidates
from spokehouse.operators.watermarks import DEFAULT_WATERMARK
from spokehouse.plans import mart, staging
from spokehouse.plans.feeds import TRIP_COLUMNS, TRIPS, WEATHER
from spokehouse.session import run_concurrently, materialized
from spokehouse.sources.days import DateSet
from spokehouse.sources.tables import Table
from spokehouse.streaming.sinks import for_each_batch


def upsert_bronze_trip_stream(
    warehouse: Warehouse, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamWriter:
    """Upsert trip files into bronze as they arrive.

    For each key, the record with the greatest file name is kept, regardless of arrival order.
    """
    landing = get_trip_landing(warehouse, folder)
    bronze = warehouse.bronze(TRIPS)

    def process_batch(files: DataFrame, number: int) -> None:
        with (
            materialized(landing.headers(landing.described(files))) as headers,
            landing.records(headers, TRIP_COLUMNS, TRIPS.keys) as records,
        ):
            run_concurrently(
                warehouse.spark,
                lambda: bronze.merge(
                    get_valid_records(records), TRIPS.keys, TRIPS.latest
                ),
                lambda: quarantine_records(
                    warehouse, TRIP_QUARANTINE, records, f"stream {number}"
                ),
            )

    return for_each_batch(
        warehouse, "bronze_trips", landing.arrivals(files_per_batch), process_batch
    )


def trip_versions(warehouse: Warehouse) -> Table:
    """Return the table maintained by :func:`keep_trip_versions`."""
    return warehouse.table("silver/trip_versions", day=TRIPS.day)


def keep_trip_versions(warehouse: Warehouse, trips: DataFrame) -> DataStreamWriter:
    """Maintain SCD Type 2 history of raw trips: one version per source file, in file name order."""

    def assign_version_numbers(rows: DataFrame) -> DataFrame:
        duplicate_candidates, unique_rows = split_duplicate_candidates(
            rows.select(*trips.columns), TRIPS.keys
        )
        # Deduplicate first so that each window partition has at most one row per file.
        versions = deduplicate_by_key(
            duplicate_candidates, [*TRIPS.keys, "meta_filename"]
        )
        version_window = Window.partitionBy(*TRIPS.keys).orderBy("meta_filename")
        history = versions.select(
            "*",
            F.row_number().over(version_window).alias("version_no"),
            F.lead("meta_filename").over(version_window).alias("replaced_by_file"),
        ).unionByName(
            unique_rows.withColumn("version_no", F.lit(1)), allowMissingColumns=True
        )
        return history.withColumn("scd_is_current", F.col("replaced_by_file").isNull())

    def process_batch(batch: DataFrame, number: int) -> None:
        merge_fn = partial(
            trip_versions(warehouse).merge,
            TRIPS.keyed(batch),
            TRIPS.keys,
            assign_version_numbers,
        )
        _merge(warehouse, "trip_versions", number, TRIPS.keyless(batch), merge_fn)

    return for_each_batch(warehouse, "trip_versions", trips, process_batch)


def keep_dim_weather(warehouse: Warehouse, readings: DataFrame) -> DataStreamWriter:
    """Maintain the weather dimension from raw readings deduplicated by reading time."""
    state_table = warehouse.table(
        "streams/dim_weather/winners", day=F.expr("date(reading_time)")
    )
    has_valid_time = (
        F.col("reading_time") > timestamp_ntz_literal(DEFAULT_WATERMARK)
    ).eqNullSafe(True)
    deduplicate = partial(WEATHER.winners, keys=("reading_time",))

    def process_batch(batch: DataFrame, number: int) -> None:
        parsed = batch.withColumn("reading_time", read_time("time_readable"))
        merge_fn = partial(
            state_table.merge,
            parsed.filter(has_valid_time),
            ["reading_time"],
            deduplicate,
        )
        rejected = parsed.filter(~has_valid_time).drop("reading_time")
        days = _merge(warehouse, "dim_weather", number, rejected, merge_fn)
        rows = mart.enrich_readings(
            staging.typed_weather(state_table.read(DateSet.of(days)))
        )
        warehouse.dim_weather.replace_days(days, rows)

    return for_each_batch(warehouse, "dim_weather", readings, process_batch)


def keep_fact_trips(warehouse: Warehouse, trips: DataFrame) -> DataStreamWriter:
    """Maintain the fact table from raw trips, using the stored calendar and weather dimensions.

    Each batch is appended to a state table of all trip versions. Its dates are then recomputed from
    the deduplicated trips, so a corrected trip is removed from its previous aggregate, and
    duplicate rows or replayed batches are counted once.
    """
    state_table = warehouse.table(
        "streams/fact_trips/seen", day=F.expr("date(start_time)")
    )

    def append_to_state(valid_trips: DataFrame) -> list[date | None]:
        state_table.append(valid_trips)
        return state_table.days_of(valid_trips)

    def read_deduplicated_trips(days: DateSet) -> DataFrame:
        return staging.cast_raw_trips(
            TRIPS.winners(state_table.read(days), staging.TRIP_KEY, sieve=True)
        )

    def process_batch(batch: DataFrame, number: int) -> None:
        valid_trips = staging.filter_valid_key_trips(batch)
        rejected = staging.unkeyed_trips(batch)
        days = _merge(
            warehouse,
            "fact_trips",
            number,
            rejected,
            partial(append_to_state, valid_trips),
        )
        rebuild_fact_days(warehouse, days, read_deduplicated_trips)
        warehouse.release_gold()

    return for_each_batch(warehouse, "fact_trips", trips, process_batch)


def _merge(
    warehouse: Warehouse,
    stream_name: str,
    number: int,
    rejected: DataFrame,
    merge_fn: Callable[[], list[date | None]],
) -> list[date | None]:
    """Run ``merge_fn`` and quarantine rejected rows concurrently. Return the merged dates."""
    quarantine_fn = partial(
        warehouse.set_aside, f"stream_{stream_name}", rejected, str(number)
    )
    days, _ = run_concurrently(warehouse.spark, merge_fn, quarantine_fn)
    return days
