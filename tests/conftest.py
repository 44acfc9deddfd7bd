"""Shared fixtures. ``TEST_DATA_DIR`` names the folder that holds sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from spokehouse.jobs.warehouse import Warehouse
from spokehouse.session import get_session, create_local_dataframe
from spokehouse.sources.csv_files import text_schema
from tests.awkward_export import generate_edge_case_tables, write_export

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession in a time zone with daylight saving, which must not affect results."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def exports(data_root, tmp_path_factory) -> dict[str, str]:
    """Return export directories by name: two provided, one of edge cases and one empty."""
    export_dirs = {name: data_root / name for name in ("sf0.001", "sf0.01")}
    export_dirs["awkward"] = write_export(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )
    export_dirs["empty"] = write_export(tmp_path_factory.mktemp("empty"), {})
    return {name: str(path) for name, path in export_dirs.items()}


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and tuples."""
    return lambda schema, rows: create_local_dataframe(spark, rows, schema)


@pytest.fixture(scope="session")
def raw(frame):
    """Return a factory that builds a DataFrame of string columns from dictionaries."""
    return lambda *rows: frame(
        text_schema(rows[0]), [tuple(row.values()) for row in rows]
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
