"""Update the SCD Type 2 history of a feed or any other source table."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.names import (
    normalize_name,
    parse_names,
    quoted,
    sanitize_column_names,
)
from spokehouse.functions.parsing import read_time
from spokehouse.jobs.runs import Run
from spokehouse.jobs.warehouse import Warehouse
from spokehouse.operators.cleaning import all_not_null, deduplicate_by_key
from spokehouse.operators.history import (
    ExtractWindow,
    apply_changes,
    is_scd_table,
    create_current_versions,
    get_pending_changes,
)
from spokehouse.operators.joins import estimate_partitions
from spokehouse.operators.sieve import split_by_candidate_keys
from spokehouse.operators.watermarks import high_watermark
from spokehouse.plans.feeds import Feed
from spokehouse.session import run_concurrently, materialized
from spokehouse.sources.days import DateSet
from spokehouse.sources.tables import Table

logger = logging.getLogger(__name__)


class InvalidSnapshot(ValueError):
    """Raised when a snapshot request has an invalid table, key columns or time column."""


@dataclass(frozen=True)
class ChangeCounts:
    """Counts of ``new``, ``changed`` and ``missing`` keys in a snapshot, by day and change type."""

    counts: Counter[tuple[date | None, str]]

    @classmethod
    def of(cls, changes: DataFrame, day: Column) -> ChangeCounts:
        """Count rows by ``day`` and ``change_type``."""
        counts = changes.groupBy(day, "change_type").count().collect()
        return cls(
            Counter({(day, change_type): count for day, change_type, count in counts})
        )

    @property
    def days(self) -> set[date | None]:
        """The days with at least one change."""
        return {day for day, _ in self.counts}

    def total(self, change_type: str) -> int:
        """Return the number of keys with ``change_type`` across all days."""
        return sum(
            count for (_, kind), count in self.counts.items() if kind == change_type
        )


def get_validated_feed(
    warehouse: Warehouse,
    table: str,
    key_columns: str | Iterable[str],
    time_column: str | None,
) -> Feed:
    """Return the feed named ``table`` after validating the key columns and time column."""
    if (feed := warehouse.feeds.get(table)) is None:
        raise InvalidSnapshot(f"There is no source table {table!r}.")
    if set(_parse_lowercase_names(key_columns)) != set(
        _parse_lowercase_names(feed.keys)
    ):
        raise InvalidSnapshot(
            f"The key of {table} is {feed.keys}, not {key_columns!r}."
        )
    feed_columns = _parse_lowercase_names(feed.columns)
    if (
        time_column is not None
        and normalize_name(time_column).lower() not in feed_columns
    ):
        raise InvalidSnapshot(f"{table} has no column {time_column!r}.")
    return feed


def snapshot_table(
    warehouse: Warehouse,
    run: Run,
    table: str,
    key_columns: str | Iterable[str],
    time_column: str | None = None,
    start: str | datetime | None = None,
    days: int | None = None,
    *,
    drop_missing: bool = False,
) -> ChangeCounts:
    """Validate the parameters and snapshot a bronze table, in full or ``days`` from ``start``."""
    feed = get_validated_feed(warehouse, table, key_columns, time_column)
    window = ExtractWindow.of(time_column, start, days)
    return snapshot_feed(warehouse, run, feed, window, drop_missing=drop_missing)


def snapshot_feed(
    warehouse: Warehouse,
    run: Run,
    feed: Feed,
    window: ExtractWindow | None = None,
    *,
    drop_missing: bool = False,
    layer: str = "silver",
    replacement_offset: int = 1,
) -> ChangeCounts:
    """Update a feed's history table from the bronze rows in ``window``.

    Only the window's partitions are read, and only those with changes are rewritten. With
    ``drop_missing``, current rows in the window whose key is no longer in bronze are removed. If
    the target is missing or is not an SCD table, it is overwritten by an initial load.
    """
    history = warehouse.history(feed, layer)
    days = None
    if window and window.column.lower() == feed.time_column.lower():
        days = DateSet.between(window.start.date(), window.end.date())
    elif window and drop_missing:
        raise InvalidSnapshot(
            "Missing keys can only be told in a window over a key column."
        )
    bronze = warehouse.bronze(feed).read(days)
    source = feed.latest(bronze, sieve=True)
    source = window.select(source) if window else source
    quarantine = partial(quarantine_keyless, warehouse, run, feed, days)

    if is_scd_table(history.columns()):
        target = history.read(days)
        num_partitions = estimate_partitions(bronze, target)
        if not drop_missing:
            target, _ = split_by_candidate_keys(target, bronze, feed.keys)
        elif window:
            target = window.select(target)
        pending_changes = get_pending_changes(
            source,
            target,
            feed.grouping_keys,
            drop_missing=drop_missing,
            partitions=num_partitions,
        )
        with materialized(pending_changes) as changes:
            count_changes = partial(ChangeCounts.of, changes, feed.day)
            change_counts, _ = run_concurrently(
                warehouse.spark, count_changes, quarantine
            )
            history.rewrite(
                change_counts.days,
                lambda existing: apply_changes(
                    existing, changes, feed.keys, run.time, replacement_offset
                ),
            )
    else:
        change_counts = _run_initial_load(history, source, feed.keys, run, quarantine)
    return _log_changes(feed.name, change_counts)


def snapshot_source(
    warehouse: Warehouse,
    run: Run,
    name: str,
    source: DataFrame,
    key_columns: str | Iterable[str],
    window: ExtractWindow | None = None,
) -> ChangeCounts:
    """Update the history table ``name`` from any DataFrame, optionally filtered to ``window``.

    All non-key columns are tracked with their source types. Column names are matched
    case-insensitively and stored in lower case. Rows with null keys are quarantined, and duplicate
    keys are resolved by keeping the row that sorts highest. ``source`` is evaluated several times,
    so it should be backed by persisted data.
    """
    if name.upper() in warehouse.feeds:
        raise InvalidSnapshot(
            f"{name} is a feed; its history follows its bronze table."
        )
    source_names = [normalize_name(column).lower() for column in source.columns]
    source = source.toDF(*sanitize_column_names(source_names))
    column_mapping, keys = dict(
        zip(source_names, source.columns)
    ), _parse_lowercase_names(key_columns)
    if not keys or not column_mapping.keys() >= set(keys):
        raise InvalidSnapshot(f"{key_columns!r} are not key columns of {name}.")
    if window and window.column.lower() not in column_mapping:
        raise InvalidSnapshot(f"{name} has no column {window.column!r}.")

    keys, history = [column_mapping[key] for key in keys], warehouse.source_history(
        name
    )
    null_key_rows = source.filter(~all_not_null(keys))
    quarantine = partial(
        warehouse.set_aside, f"{name.lower()}_keyless", null_key_rows, run.id
    )
    deduplicated = deduplicate_by_key(
        source.filter(all_not_null(keys)), keys, sieve=True
    )
    if window:
        deduplicated = replace(
            window, column=column_mapping[window.column.lower()]
        ).select(deduplicated)
    if not is_scd_table(history.columns()):
        return _log_changes(
            name, _run_initial_load(history, deduplicated, keys, run, quarantine)
        )

    current = history.read(DateSet.of([None]))
    pending_changes = get_pending_changes(
        deduplicated, current, keys, partitions=estimate_partitions(source, current)
    )
    with materialized(pending_changes) as changes:
        count_changes = partial(ChangeCounts.of, changes, F.lit(None))
        change_counts, _ = run_concurrently(warehouse.spark, count_changes, quarantine)
        days = [None, run.time.date()] if change_counts.counts else []
        history.rewrite(
            days, lambda existing: apply_changes(existing, changes, keys, run.time)
        )
    return _log_changes(name, change_counts)


def merge_and_publish(warehouse: Warehouse, run: Run, feed: Feed) -> ChangeCounts:
    """Merge a full feed into its bronze history table, then replace the silver one with a copy."""
    change_counts = snapshot_feed(
        warehouse, run, feed, layer="bronze", replacement_offset=0
    )
    warehouse.history(feed, "bronze").publish(warehouse.history(feed))
    return change_counts


def quarantine_keyless(
    warehouse: Warehouse, run: Run, feed: Feed, days: DateSet | None = None
) -> None:
    """Quarantine bronze rows, undated or within ``days``, that have an incomplete key."""
    rejected = feed.keyless(warehouse.bronze(feed).read(days and days.or_undated()))
    warehouse.set_aside(f"{feed.name.lower()}_keyless", rejected, run.id)


def latest_time(table: Table, feed: Feed, column: str | None = None) -> datetime | None:
    """Return the latest parseable timestamp in a bronze or history table, expired rows included."""
    column = column or feed.time_column
    df = table.read_tail() if column == feed.time_column else table.read()
    return high_watermark(df, read_time(quoted(column)))


def _parse_lowercase_names(names: str | Iterable[str] | None) -> list[str]:
    return [name.lower() for name in parse_names(names or [])]


def _run_initial_load(
    history: Table,
    source: DataFrame,
    keys: Sequence[str],
    run: Run,
    quarantine: Callable[[], None],
) -> ChangeCounts:
    versions = create_current_versions(source, keys, run.time)
    run_concurrently(history.spark, partial(history.overwrite, versions), quarantine)
    return ChangeCounts.of(
        history.read().withColumn("change_type", F.lit("new")), history.day
    )


def _log_changes(name: str, change_counts: ChangeCounts) -> ChangeCounts:
    totals = map(change_counts.total, ("new", "changed", "missing"))
    logger.info("%s: %d new, %d changed and %d dropped keys.", name, *totals)
    return change_counts
