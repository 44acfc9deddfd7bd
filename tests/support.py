"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import csv
import math
from collections.abc import Callable, Iterable
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame, SparkSession

from spokehouse.jobs.warehouse import Warehouse
from spokehouse.plans.feeds import TRIP_COLUMNS, TRIPS, WEATHER
from spokehouse.queries.export import SCHEMAS
from spokehouse.sources.tables import Table

parse_timestamp = datetime.fromisoformat


def trip(starttime: str | None, bikeid: str | None = "1", **overrides) -> dict:
    """Build a raw record for a trip of about 1.4 km, with optional column overrides."""
    defaults = {
        "tripduration": "600",
        "start_station_id": "72.0",
        "start_station_name": "First Ave",
        "start_station_latitude": "40.75",
        "start_station_longitude": "-73.99",
        "end_station_id": "505.0",
        "end_station_name": "Pier",
        "end_station_latitude": "40.76",
        "end_station_longitude": "-73.98",
        "usertype": "Subscriber",
        "birth_year": "1985",
        "gender": "2",
        "meta_filename": "a.csv",
    }
    key = {"starttime": starttime, "bikeid": bikeid}
    return dict.fromkeys(TRIPS.columns) | defaults | key | overrides


def reading(time_readable: str | None, **overrides) -> dict:
    """Build a raw weather record for the location of :func:`trip`, with optional column overrides."""
    defaults = {
        "time_readable": time_readable,
        "city_id": "1",
        "city_latitude": "40.714272",
        "city_longitude": "-74.005966",
        "weather_description": "light rain",
        "weather_main": "Rain",
        "temperature": "280.15",
        "pressure": "1012",
    }
    return dict.fromkeys(WEATHER.columns) | defaults | overrides


def write_csv(
    path: Path, rows: list[dict], columns: Iterable[str] = TRIP_COLUMNS
) -> None:
    """Write a CSV landing file, using the trip columns by default."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        dialect = {"quoting": csv.QUOTE_ALL, "doublequote": False, "escapechar": "\\"}
        writer = csv.DictWriter(file, list(columns), extrasaction="ignore", **dialect)
        writer.writeheader()
        writer.writerows(rows)


def logged(warehouse: Warehouse) -> list[str]:
    """Return the log entries as ``STEP STATUS`` strings, oldest first."""
    entries = warehouse.log.read().orderBy("log_timestamp").collect()
    return [f"{entry.step_name} {entry.step_status}" for entry in entries]


def stop(*args, **kwargs):
    """Simulate a job interruption when patched in for a step."""
    raise InterruptedError("stopped by the test")


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(
    spark: SparkSession, action: Callable[[], Any]
) -> tuple[Any, int]:
    """Run an action and return its result and the shuffle bytes written."""
    return _measure_bytes(spark, action, "shuffleBytesWritten")


def spilled_bytes(spark: SparkSession, action: Callable[[], Any]) -> tuple[Any, int]:
    """Run an action and return its result and the bytes spilled to disk."""
    return _measure_bytes(spark, action, "diskBytesSpilled")


def _measure_bytes(
    spark: SparkSession, action: Callable[[], Any], metric_name: str
) -> tuple[Any, int]:
    context = spark.sparkContext._jsc.sc()
    registry = (
        context.env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
        .metricRegistry()
    )

    def read_counter() -> int:
        return registry.counter(metric_name).getCount()

    before = read_counter()
    return action(), read_counter() - before


def count_files_read(df: DataFrame, table: Table) -> int:
    """Run a query and count the files scanned from ``table`` after pruning."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scan.metrics().apply("numFiles").value()
        for scan in map(leaves.apply, range(leaves.size()))
        if scan.nodeName().startswith("Scan parquet")
        and table.path in scan.relation().location().rootPaths().toString()
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only ``columns``."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by non-float values first, so floating-point error cannot reorder them."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [(v is not None, 0 if isinstance(v, float) else v) for v in row]
        return exact_key, [v for v in row if isinstance(v, float)]

    return sorted(rows, key=sort_key)


def open_export(folder: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the exported tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that column names, types and rows match DuckDB, with a 1e-6 tolerance for floats."""
    actual = df.toArrow()
    expected = connection.sql(sql).to_arrow_table()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_rows, expected_rows = (
        sort_rows(zip(*table.to_pydict().values())) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual_rows) == len(expected_rows)


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-6, abs_tol=1e-6)
    return ours == theirs
