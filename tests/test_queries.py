"""Verify that each query with a DuckDB reference statement returns the same results."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from spokehouse.queries.catalog import discover_queries
from spokehouse.queries.ingestion import load_audit
from spokehouse.queries.statements import has_statement, statement
from tests.support import assert_matches_sql, open_export

QUERIES = discover_queries()
# Queries that return rows or create tables even when the input is empty.
FIXED_ROW_QUERIES = (
    "calendar_slicer change_metrics kpi_card load_files_to_report measure_cube snapshot_backfill"
    " stream_fact_trips trips_drilldown validate_staging_values version_column_changes"
).split()
CASES = [
    *(
        (name, data)
        for data in ("awkward", "sf0.001")
        for name in QUERIES
        if has_statement(name)
    ),
    *((name, "empty") for name in FIXED_ROW_QUERIES),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, exports):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def compare(query_name: str, dataset: str) -> None:
        result_df = QUERIES[query_name](spark, exports[dataset])
        assert_matches_sql(
            result_df, open_export(exports[dataset]), statement(query_name)
        )

    selected = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(compare, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


def test_audit_counts_all_records_under_one_execution_id(spark, exports):
    audit_df = load_audit(spark, exports["awkward"])
    assert audit_df.select("execution_id").dropna().distinct().count() == 1
    connection = open_export(exports["awkward"])
    assert_matches_sql(
        audit_df.drop("execution_id"), connection, statement("audit_counts")
    )
