"""The command line: ``python -m spokehouse WAREHOUSE COMMAND ...``."""

from __future__ import annotations

import argparse
import logging
import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from spokehouse.functions.names import parse_names
from spokehouse.functions.times import parse_moment
from spokehouse.jobs import (
    corrections,
    exports,
    gold,
    ingest,
    repair,
    snapshot,
    windows,
)
from spokehouse.jobs.deploy import deploy, resize_calendar
from spokehouse.jobs.files import FILES_PER_BATCH
from spokehouse.jobs.refresh import build_from_files, refresh, get_refresh_status
from spokehouse.jobs.runs import Run, utc_now
from spokehouse.jobs.views import register_views
from spokehouse.jobs.warehouse import Warehouse
from spokehouse.operators.history import ExtractWindow
from spokehouse.plans.calendar import Calendar
from spokehouse.plans.feeds import FEEDS, TRIP_COLUMNS
from spokehouse.plans.reports import ATTRIBUTES, MEASURES
from spokehouse.queries.export import export_warehouse
from spokehouse.session import get_session
from spokehouse.sources.catalog import read_table, save_table
from spokehouse.sources.tables import Table
from spokehouse.streaming.layers import upsert_bronze_trip_stream
from spokehouse.streaming.sinks import process_available_input

logger = logging.getLogger(__name__)

Arguments = argparse.Namespace


def _deploy(warehouse: Warehouse, run: Run, args: Arguments) -> None:
    """Seed the snapshot control table and publish the calendar."""
    deploy(warehouse, run, Calendar(args.first_day, args.last_day))


def _resize_calendar(warehouse: Warehouse, run: Run, args: Arguments) -> None:
    """Publish a calendar with another range, and re-key the loaded trips."""
    resize_calendar(warehouse, Calendar(args.first_day, args.last_day))


def _build(warehouse: Warehouse, run: Run, args: Arguments) -> None:
    """Build an empty warehouse from its landing folders."""
    calendar = Calendar(args.first_day, args.last_day)
    build_from_files(warehouse, args.trip_folder, args.weather_folder, run, calendar)


def _validate_files(warehouse: Warehouse, run: Run, args: Arguments) -> DataFrame:
    """Check trip files for header drift and malformed records."""
    return (
        ingest.get_trip_landing(warehouse, args.folder)
        .validate(TRIP_COLUMNS)
        .orderBy("file_path")
    )


def _list_files(warehouse: Warehouse, run: Run, args: Arguments) -> DataFrame:
    """Show which trip files are loaded, pending or rejected."""
    return ingest.get_landing_status(warehouse, args.folder).orderBy("file_path")


def _ingest_trips(warehouse: Warehouse, run: Run, args: Arguments) -> DataFrame:
    """Upsert pending trip files into bronze."""
    ingest.ingest_trips(warehouse, args.folder, run, max_files=args.max_files)
    return ingest.get_audit_entries(warehouse, run).orderBy("file_name")


def _stream_trips(warehouse: Warehouse, run: Run, args: Arguments) -> None:
    """Upsert trip files into bronze as they arrive."""
    writer = upsert_bronze_trip_stream(warehouse, args.folder, args.files_per_batch)
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        process_available_input(writer)


def _reload_trips(warehouse: Warehouse, run: Run, args: Arguments) -> None:
    """Rebuild bronze trips from all files."""
    ingest.reload_trips(warehouse, args.folder, run, follow_headers=args.follow_headers)


def _ingest_weather(warehouse: Warehouse, run: Run, args: Arguments) -> None:
    """Upsert weather exports into bronze."""
    exports.ingest_weather(warehouse, args.folder, run)


def _ingest_csv(warehouse: Warehouse, run: Run, args: Arguments) -> None:
    """Upsert any CSV exports into a bronze table, each file by its own header."""
    precedence = parse_names(args.greatest.lower())
    exports.ingest_csv(warehouse, args.folder, run, args.table, args.keys, precedence)


def _import_table(warehouse: Warehouse, run: Run, args: Arguments) -> None:
    """Replace a table's bronze rows or history with a catalog table or Parquet data."""
    if feed := FEEDS.get(args.table.upper()):
        target = warehouse.history(feed) if args.history else warehouse.bronze(feed)
    else:
        target = (
            warehouse.source_history(args.table)
            if args.history
            else _get_bronze_table(warehouse, args)
        )
    target.overwrite(_read_source(warehouse, args))


def _snapshot(warehouse: Warehouse, run: Run, args: Arguments) -> None:
    """Update the history of a bronze table or of any other, leaving the control table alone."""
    window = (args.time_column, args.start, args.days)
    if args.table.upper() in FEEDS and not args.source:
        snapshot.snapshot_table(
            warehouse,
            run,
            args.table.upper(),
            args.keys,
            *window,
            drop_missing=args.drop_missing,
        )
    elif args.drop_missing:
        raise snapshot.InvalidSnapshot(
            "Only the history of a feed can drop missing keys."
        )
    else:
        rows = (
            _read_source(warehouse, args)
            if args.source
            else _get_bronze_table(warehouse, args).read()
        )
        window = ExtractWindow.of(*window)
        snapshot.snapshot_source(warehouse, run, args.table, rows, args.keys, window)


def _get_bronze_table(warehouse: Warehouse, args: Arguments) -> Table:
    return warehouse.table(f"bronze/{args.table.lower()}")


def _read_source(warehouse: Warehouse, args: Arguments) -> DataFrame:
    if (rows := read_table(warehouse.spark, args.source)) is None:
        raise FileNotFoundError(f"There is no table {args.source}.")
    return rows


def _backfill(warehouse: Warehouse, run: Run, args: Arguments) -> DataFrame:
    """Snapshot window after window until the history has caught up."""
    return windows.build_backfill_report(
        warehouse, windows.backfill(warehouse, run, args.table)
    )


def _refresh(warehouse: Warehouse, run: Run, args: Arguments) -> DataFrame:
    """Update the histories and gold. Repeat the run id and time to resume a failed run."""
    refresh(warehouse, run, strict=args.strict)
    return get_refresh_status(warehouse)


def _repair_trips(warehouse: Warehouse, run: Run, args: Arguments) -> DataFrame:
    """Take in late and corrected trips, and rebuild their dates."""
    return repair.repair_trips(warehouse, run).orderBy("start_date")


def _mend_history(warehouse: Warehouse, run: Run, args: Arguments) -> DataFrame:
    """Remove the repeats, gaps and overlaps of the trip history; list the corrected versions."""
    return corrections.mend_history(warehouse, run).repaired


def _retract(warehouse: Warehouse, run: Run, args: Arguments) -> DataFrame:
    """Back the trip files whose names start as given out of bronze, history and gold."""
    return corrections.retract_files(warehouse, run, args.names).orderBy(
        "dim_date_id_trip"
    )


def _rematch_weather(warehouse: Warehouse, run: Run, args: Arguments) -> DataFrame:
    """Take in late readings, and rebuild the dates whose trips match anew."""
    return repair.rematch_weather(warehouse)


def _check_fact(warehouse: Warehouse, run: Run, args: Arguments) -> DataFrame:
    """List the fact dates that no longer agree with the histories."""
    check = repair.rebuild_stale_dates if args.rebuild else repair.stale_dates
    return check(warehouse).orderBy("dim_date_id_trip")


def _rebuild_dates(warehouse: Warehouse, run: Run, args: Arguments) -> None:
    """Recompute the fact for the given dates."""
    gold.rebuild_fact_days(warehouse, args.dates)
    warehouse.release_gold()


def _report(warehouse: Warehouse, run: Run, args: Arguments) -> DataFrame:
    """Measures by attributes, from the latest release of gold."""
    filters: dict[str, list[str]] = {}
    for attribute, value in args.where:
        filters.setdefault(attribute, []).append(value)
    figures = warehouse.gold().model.query(args.measures, args.by, filters)
    return figures.orderBy(*args.by) if args.by else figures


def _sql(warehouse: Warehouse, run: Run, args: Arguments) -> DataFrame:
    """Run Spark SQL over the warehouse's tables and views."""
    register_views(warehouse)
    return warehouse.spark.sql(args.statement)


def _export(warehouse: Warehouse, run: Run, args: Arguments) -> None:
    """Write the tables that the ready-made queries read to a new folder."""
    export_warehouse(warehouse, args.folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spokehouse", description="Run a warehouse job."
    )
    parser.add_argument("warehouse", help="the warehouse's root folder")
    parser.add_argument("--run-id", default=str(uuid.uuid4()))
    parser.add_argument("--run-time", type=parse_moment, default=utc_now())
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument("--output-table", help="also enter that folder in the catalog")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(action, *positional: str) -> argparse.ArgumentParser:
        name = action.__name__.lstrip("_").replace("_", "-")
        options = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        options.set_defaults(action=action)
        for argument in positional:
            options.add_argument(argument)
        return options

    for options in (command(_deploy), command(_build, "trip_folder", "weather_folder")):
        options.add_argument(
            "--first-day", type=date.fromisoformat, default=Calendar.first
        )
        options.add_argument(
            "--last-day", type=date.fromisoformat, default=Calendar.last
        )
    options = command(_resize_calendar)
    options.add_argument("first_day", type=date.fromisoformat)
    options.add_argument("last_day", type=date.fromisoformat)
    command(_validate_files, "folder")
    command(_list_files, "folder")
    command(_ingest_trips, "folder").add_argument("--max-files", type=int)
    options = command(_stream_trips, "folder")
    options.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    options.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    command(_reload_trips, "folder").add_argument(
        "--follow-headers", action="store_true"
    )
    command(_ingest_weather, "folder")
    options = command(_ingest_csv, "folder", "table", "keys")
    options.add_argument(
        "--greatest", default="", help="the columns by which a key's row wins"
    )
    command(_import_table, "table", "source").add_argument(
        "--history", action="store_true"
    )
    options = command(_snapshot, "table", "keys")
    options.add_argument(
        "--source", help="a catalog table or Parquet data, instead of bronze"
    )
    options.add_argument("--time-column")
    options.add_argument("--start", type=parse_moment)
    options.add_argument("--days", type=int)
    options.add_argument("--drop-missing", action="store_true")
    command(_backfill, "table")
    command(_refresh).add_argument("--strict", action="store_true")
    command(_repair_trips)
    command(_mend_history)
    command(_retract).add_argument("names", nargs="+")
    command(_rematch_weather)
    command(_check_fact).add_argument("--rebuild", action="store_true")
    command(_rebuild_dates).add_argument("dates", nargs="+", type=date.fromisoformat)
    options = command(_report)
    options.add_argument(
        "--measures", nargs="+", choices=list(MEASURES), default=list(MEASURES)
    )
    options.add_argument(
        "--by", nargs="+", choices=ATTRIBUTES, default=[], metavar="NAME"
    )
    options.add_argument(
        "--where", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    command(_sql, "statement")
    command(_export, "folder")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A result is written to ``--output``, or else its first rows are printed."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.output_table and not args.output:
        parser.error("--output-table needs --output")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("spokehouse").setLevel(logging.INFO)

    warehouse = Warehouse(get_session(), args.warehouse)
    logger.info("--run-id %s --run-time %s", args.run_id, args.run_time.isoformat())
    try:
        result = args.action(warehouse, Run(args.run_id, args.run_time), args)
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"spokehouse: {error}\n")
    if result is None:
        return
    if args.output_table:
        save_table(result, args.output_table, args.output)
    elif args.output:
        result.write.parquet(args.output)
    else:
        result.show(100, truncate=False)
