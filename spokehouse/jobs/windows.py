"""Run snapshots driven by the control table and advance their extract windows."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.names import normalize_name, quoted
from spokehouse.functions.parsing import read_time
from spokehouse.functions.times import timestamp_ntz_literal
from spokehouse.jobs import snapshot
from spokehouse.jobs.runs import SNAPSHOT, Run
from spokehouse.jobs.warehouse import Warehouse
from spokehouse.operators.history import ExtractWindow
from spokehouse.session import run_concurrently, create_local_dataframe

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Control:
    """A row of the snapshot control table."""

    table: str
    key_columns: str
    time_column: str | None
    start: datetime | None
    days: int | None
    is_active: bool | None

    @property
    def window(self) -> ExtractWindow | None:
        """The next extract window, or None for a full-table snapshot."""
        return ExtractWindow.of(self.time_column, self.start, self.days)


@dataclass(frozen=True)
class SnapshotResult:
    """A control row's result: ``skipped``, ``rejected``, or ``done`` with the optional fields."""

    control: Control
    status: str
    changes: snapshot.ChangeCounts | None = None
    next_from: datetime | None = None
    stalled: bool | None = None


def snapshot_configured_tables(warehouse: Warehouse, run: Run) -> list[SnapshotResult]:
    """Snapshot the configured tables concurrently, then advance all their windows in one write.

    The control table records the run id, so restarting the run cannot advance a window twice.
    """
    with warehouse.log.step(run, SNAPSHOT):
        if warehouse.snapshot_control.version().notes.get("moved_by") == run.id:
            return []
        tasks = (
            partial(_process_control_row, warehouse, run, control)
            for control in _read_control_rows(warehouse)
        )
        results = run_concurrently(warehouse.spark, *tasks)
        _advance_windows(warehouse, results, run, moved_by=run.id)
    return results


def backfill(warehouse: Warehouse, run: Run, table: str) -> list[SnapshotResult]:
    """Snapshot consecutive windows from the stored start until the window stops advancing.

    Each pass commits its history before the next window start, so an interrupted backfill resumes.
    """
    results: list[SnapshotResult] = []
    with warehouse.log.step(run, SNAPSHOT):
        control = next(
            (row for row in _read_control_rows(warehouse) if row.table == table), None
        )
        if not (control and control.is_active and control.window):
            raise snapshot.InvalidSnapshot(
                f"The control table has no active window for {table}."
            )
        snapshot.get_validated_feed(
            warehouse, table, control.key_columns, control.time_column
        )
        while not (results and results[-1].stalled):
            result = _process_control_row(
                warehouse, replace(run, id=f"{run.id} {control.start}"), control
            )
            _advance_windows(warehouse, [result], run)
            control = replace(control, start=result.next_from)
            results.append(result)
    return results


def build_snapshot_report(
    warehouse: Warehouse, results: Sequence[SnapshotResult]
) -> DataFrame:
    """Return each control row's status and, if done, its counts and next window start."""

    def build_row(result: SnapshotResult) -> tuple:
        table = result.control.table
        counts = (None, None, None)
        if result.changes:
            history_count = warehouse.history(warehouse.feeds[table]).read().count()
            counts = (
                result.changes.total("new"),
                result.changes.total("changed"),
                history_count,
            )
        return (table, result.status, *counts, result.next_from, result.stalled)

    return create_local_dataframe(
        warehouse.spark,
        run_concurrently(
            warehouse.spark, *(partial(build_row, result) for result in results)
        ),
        "source_table_name string, status string, new_keys bigint, changed_keys bigint,"
        " history_rows bigint, next_from timestamp_ntz, stalled boolean",
    )


def build_backfill_report(
    warehouse: Warehouse, results: Sequence[SnapshotResult]
) -> DataFrame:
    """Return one row per window. Source keys after the last one indicate a stall at a data gap."""
    windows = [result.control.window for result in results]
    feed = warehouse.feeds[results[0].control.table]
    column = windows[0].column
    deduped_df = feed.winners(
        feed.keyed(warehouse.bronze(feed).read()), feed.grouping_keys, [column]
    )
    count_exprs = (
        F.count_if(F.col("time") > timestamp_ntz_literal(window.end))
        for window in windows
    )
    remaining_counts = (
        deduped_df.select(read_time(quoted(column)).alias("time"))
        .agg(*count_exprs)
        .first()
    )
    if remaining_counts[-1]:
        logger.warning(
            "The backfill of %s left %d later keys unloaded.",
            feed.name,
            remaining_counts[-1],
        )
    rows = (
        (
            run_no,
            window.start,
            window.end,
            result.changes.total("new"),
            result.next_from,
            remaining,
        )
        for run_no, (window, result, remaining) in enumerate(
            zip(windows, results, remaining_counts), start=1
        )
    )
    return create_local_dataframe(
        warehouse.spark,
        rows,
        "run_no int, window_start timestamp_ntz, window_end timestamp_ntz, new_keys bigint,"
        " next_from timestamp_ntz, keys_beyond bigint",
    )


def _read_control_rows(warehouse: Warehouse) -> list[Control]:
    control_df = warehouse.snapshot_control.read().select(
        "source_table_name",
        "key_columns",
        "timestamp_column_name",
        "extract_timestamp_from",
        "extract_range_in_days",
        "is_active",
    )
    return [Control(*row) for row in control_df.collect()]


def _process_control_row(
    warehouse: Warehouse, run: Run, control: Control
) -> SnapshotResult:
    if not control.is_active:
        return SnapshotResult(control, "skipped")
    column = control.time_column
    try:
        feed = snapshot.get_validated_feed(
            warehouse, control.table, control.key_columns, column
        )
    except snapshot.InvalidSnapshot as error:
        logger.error("Control row rejected: %s", error)
        return SnapshotResult(control, "rejected")

    changes = snapshot.snapshot_feed(warehouse, run, feed, control.window)
    latest_time = column and snapshot.latest_time(
        warehouse.history(feed), feed, normalize_name(column)
    )
    next_from = latest_time or control.start
    stalled = control.start is not None and next_from <= control.start
    if stalled:
        logger.warning(
            "The window of %s does not move past %s.", control.table, control.start
        )
    return SnapshotResult(control, "done", changes, next_from, stalled)


def _advance_windows(
    warehouse: Warehouse, results: Sequence[SnapshotResult], run: Run, **metadata
) -> None:
    start = F.col("extract_timestamp_from")
    updated_at = F.col("last_updated_at")
    for result in results:
        if result.status == "done":
            matches_table = F.col("source_table_name") == result.control.table
            start = F.when(
                matches_table, timestamp_ntz_literal(result.next_from)
            ).otherwise(start)
            updated_at = F.when(
                matches_table, timestamp_ntz_literal(run.time)
            ).otherwise(updated_at)
    table = warehouse.snapshot_control
    updated_df = table.read().withColumns(
        {"extract_timestamp_from": start, "last_updated_at": updated_at}
    )
    table.overwrite(updated_df, **metadata)
