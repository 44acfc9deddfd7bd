"""Upsert folders of CSV exports into bronze, mapping columns by each file's header."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from spokehouse.functions.names import parse_names, quoted, sanitize_column_names
from spokehouse.jobs.files import (
    FILES_PER_BATCH,
    FileLedger,
    iter_file_batches,
    quarantine_records,
)
from spokehouse.jobs.runs import INGESTION_CSV, INGESTION_WEATHER, Run
from spokehouse.jobs.warehouse import Warehouse
from spokehouse.operators.cleaning import Cast
from spokehouse.plans.feeds import WEATHER, Feed
from spokehouse.session import materialized
from spokehouse.sources.landing import LandingZone, get_header_names
from spokehouse.sources.tables import Table


def ingest_weather(warehouse: Warehouse, folder: str, run: Run) -> None:
    """Upsert the weather exports under ``folder`` by reading time, preferring the latest export."""
    with warehouse.log.step(run, INGESTION_WEATHER):
        _ingest(warehouse, folder, run, WEATHER, declared=WEATHER.columns)


def ingest_csv(
    warehouse: Warehouse,
    folder: str,
    run: Run,
    table: str,
    key_columns: str | Iterable[str],
    precedence: Sequence[str | Cast] = (),
) -> Table:
    """Upsert full rows from the files under ``folder`` into the bronze ``table``, and return it.

    No schema is required. Fields are mapped by header name, lowercased and with spaces replaced by
    underscores, and new columns are added through schema evolution. Rows are deduplicated by key,
    keeping the highest by ``precedence``, with all columns as tiebreakers. Rows are partitioned by
    the date of the first key column when it parses as a timestamp.

    Files missing a key column, malformed records and records without a key are quarantined.
    Previously loaded files are skipped unless they have changed.
    """
    keys = tuple(key.lower() for key in parse_names(key_columns))
    if not keys or tuple(sanitize_column_names(keys)) != keys:
        raise ValueError(f"{key_columns!r} cannot be the key of a table.")
    feed = Feed(table, keys, keys, keys[0], tuple(precedence), empty_is_null=True)
    bronze = warehouse.bronze(feed)
    if table.upper() in warehouse.feeds:
        raise ValueError(f"{table} is a feed, and has a load of its own.")
    if bronze.exists() and bronze.version().notes.get("keys") != list(keys):
        raise ValueError(f"{table} was not loaded by the key {key_columns!r}.")
    with warehouse.log.step(run, INGESTION_CSV):
        _ingest(warehouse, folder, run, feed)
    return bronze


def _ingest(
    warehouse: Warehouse,
    folder: str,
    run: Run,
    feed: Feed,
    declared: Sequence[str] = (),
) -> None:
    """Upsert new and modified files into the feed's bronze table in batches.

    The ``declared`` columns keep their order; the rest follow in order of first appearance.
    """
    source_name = f"{feed.name.lower()}_files"
    bronze = warehouse.bronze(feed)
    landing = LandingZone(warehouse.spark, folder, feed.keys, lower_case=True)
    precedence_columns = [
        col.source if isinstance(col, Cast) else col for col in feed.precedence
    ]
    ledger = FileLedger(warehouse, source_name)
    with materialized(landing.headers(ledger.unread(landing.files()))) as files_df:
        for _, headers_df in iter_file_batches(files_df, "file_path", FILES_PER_BATCH):
            source_columns = list(
                dict.fromkeys(
                    [
                        *declared,
                        *get_header_names(headers_df),
                        *feed.keys,
                        *precedence_columns,
                    ]
                )
            )
            column_mapping = dict(
                zip(sanitize_column_names(source_columns), source_columns)
            )
            with landing.records(
                headers_df, column_mapping, feed.keys, multiline=True
            ) as records_df:
                quarantine_records(warehouse, source_name, records_df, run.id)
                valid_df = records_df.filter("reject_reason IS NULL").selectExpr(
                    *map(quoted, column_mapping)
                )
                bronze.merge(valid_df, feed.keys, feed.latest, keys=feed.keys)
            ledger.enter(headers_df)
