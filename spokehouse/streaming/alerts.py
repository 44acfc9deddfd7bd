"""Monitor the execution log for steps that exceed their timeout."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spokehouse.functions.times import timestamp_ntz_literal, add_duration
from spokehouse.jobs.warehouse import Warehouse
from spokehouse.operators.cleaning import all_not_null
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.watermarks import high_watermark
from spokehouse.session import run_concurrently
from spokehouse.sources.days import DateSet
from spokehouse.sources.tables import Table
from spokehouse.streaming.sinks import for_each_batch

STEP_TIMEOUT = timedelta(hours=12)

_STEP_KEY = ["execution_id", "step_name"]
_OPEN_STEPS_SCHEMA = (
    "execution_id string, step_name string, started_at timestamp_ntz, deadline timestamp_ntz,"
    " overdue boolean"
)


def _get_open_steps_table(warehouse: Warehouse) -> Table:
    return warehouse.table("control/open_steps", schema=_OPEN_STEPS_SCHEMA)


def get_overdue_steps(warehouse: Warehouse) -> DataFrame:
    """Return the active alerts: open steps whose deadline is before the latest log timestamp."""
    return _get_open_steps_table(warehouse).read().filter("overdue").drop("overdue")


def watch_steps(
    warehouse: Warehouse, log: DataFrame, timeout: timedelta = STEP_TIMEOUT
) -> DataStreamWriter:
    """Track start events that have no matching end event within ``timeout``.

    A matching end event that arrives late clears the alert.

    End events are aggregated to the first and last end time per step and time bucket, where each
    bucket is one timeout long. The interval from a start to its deadline covers the rest of its
    bucket and the beginning of the next, so those two values are enough to detect a match, however
    often the step was retried. The timeout must not change once a stream has started.
    """
    end_times_table = warehouse.table(
        "streams/open_steps/endings", day=F.expr("date(slot)")
    )
    open_steps_table = _get_open_steps_table(warehouse)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        entries = batch.filter(all_not_null(_STEP_KEY))
        new_starts = _select_start_events(entries, timeout)
        buckets = F.array(_slot("started_at", timeout), _slot("deadline", timeout))
        end_days, start_days, batch_watermark = run_concurrently(
            warehouse.spark,
            lambda: end_times_table.merge(
                _select_end_events(entries, timeout),
                [*_STEP_KEY, "slot"],
                _aggregate_end_times,
            ),
            lambda: end_times_table.days_of(
                new_starts.select(F.explode(buckets).alias("slot"))
            ),
            lambda: high_watermark(batch, "log_timestamp"),
        )
        stored_watermark = open_steps_table.version().notes.get(
            "clock", str(datetime.min)
        )
        watermark = max(
            datetime.fromisoformat(stored_watermark), batch_watermark or datetime.min
        )

        # Stored starts can only match new end events, and new starts only those in nearby buckets.
        candidate_ends = end_times_table.read(DateSet.of([*end_days, *start_days]))
        start_events = (
            open_steps_table.read().drop("overdue").unionByName(new_starts).distinct()
        )
        is_overdue = F.col("deadline") < timestamp_ntz_literal(watermark)
        open_steps = _find_unmatched_starts(
            start_events, candidate_ends, timeout
        ).withColumn("overdue", is_overdue)
        open_steps_table.overwrite(open_steps, clock=str(watermark))

    return for_each_batch(warehouse, "open_steps", log, process_batch)


def _slot(time: str, timeout: timedelta) -> Column:
    """Round ``time`` down to the start of its time bucket, using buckets of length ``timeout``."""
    origin = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
    seconds = timeout // timedelta(seconds=1)
    elapsed = f"CAST({time} - {origin} AS BIGINT)"
    return F.expr(
        f"{origin} + ({elapsed} DIV {seconds}) * {seconds} * INTERVAL 1 SECOND"
    )


def _select_start_events(entries: DataFrame, timeout: timedelta) -> DataFrame:
    return entries.filter("step_status = 'STARTED'").select(
        *_STEP_KEY,
        F.col("log_timestamp").alias("started_at"),
        add_duration("log_timestamp", timeout).alias("deadline"),
    )


def _select_end_events(entries: DataFrame, timeout: timedelta) -> DataFrame:
    return entries.filter("step_status IN ('FINISHED', 'FAILED')").select(
        *_STEP_KEY,
        _slot("log_timestamp", timeout).alias("slot"),
        F.col("log_timestamp").alias("first_end"),
        F.col("log_timestamp").alias("last_end"),
    )


def _aggregate_end_times(endings: DataFrame) -> DataFrame:
    return endings.groupBy(*_STEP_KEY, "slot").agg(
        F.min("first_end").alias("first_end"), F.max("last_end").alias("last_end")
    )


def _find_unmatched_starts(
    start_events: DataFrame, endings: DataFrame, timeout: timedelta
) -> DataFrame:
    join_conditions = {
        "started_at": "last_end >= started_at",
        "deadline": "first_end <= deadline",
    }
    for time_column, condition in join_conditions.items():
        bucketed = start_events.withColumn("slot", _slot(time_column, timeout))
        start_events = lookup_join(
            bucketed, endings, [*_STEP_KEY, "slot"], "anti", condition=condition
        )
    return start_events.drop("slot")
