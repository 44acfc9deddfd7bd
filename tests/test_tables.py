"""Tests for versioned tables: partition overwrites and write atomicity."""

from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.sources.catalog import read_table, save_table
from spokehouse.sources.days import DateSet
from spokehouse.sources.tables import Table
from tests.support import count_files_read, sort_rows, collect_sorted_tuples

SCHEMA = "day date, value string"
JAN1 = date(2019, 1, 1)
JAN2 = date(2019, 1, 2)
FEB1 = date(2019, 2, 1)
ROWS = [(None, "undated"), (JAN1, "a"), (JAN2, "b"), (FEB1, "c")]


@pytest.fixture(params=["written", "borrowed"])
def table(request, spark, frame, tmp_path) -> Table:
    table = Table(spark, tmp_path / "t [1]", day=F.col("day"))
    if request.param == "borrowed":
        frame(SCHEMA, ROWS).write.parquet(str(tmp_path / "given"))
        table.borrow(str(tmp_path / "given"))
    else:
        table.overwrite(frame(SCHEMA, ROWS))
    return table


@pytest.fixture
def daily(spark, frame, tmp_path) -> Table:
    table = Table(spark, tmp_path / "t", day=F.col("day"))
    table.overwrite(frame(SCHEMA, ROWS))
    return table


def test_replace_days_does_not_affect_other_partitions_or_open_readers(table, frame):
    original_df = table.read()
    table.replace_days([JAN1, None], frame(SCHEMA, [(JAN1, "new")]))
    assert collect_sorted_tuples(table.read()) == [
        (JAN1, "new"),
        (JAN2, "b"),
        (FEB1, "c"),
    ]
    assert (
        collect_sorted_tuples(table.read(DateSet.between(JAN2, None).or_undated()))
        == ROWS[2:]
    )
    assert (
        collect_sorted_tuples(original_df)
        == collect_sorted_tuples(table.read(version=1))
        == ROWS
    )


def test_read_tail_finds_latest_non_empty_partition(table, frame):
    table.replace_days([FEB1], frame(SCHEMA, []))
    assert table.read_tail().agg(F.max("day")).first()[0] == JAN2


def test_merge_combines_batch_with_matching_partitions(table, frame):
    batch_df = frame(SCHEMA, [(JAN1, "a"), (None, "more")])
    assert set(table.merge(batch_df, ["day"], DataFrame.distinct)) == {JAN1, None}
    assert collect_sorted_tuples(table.read()) == sort_rows([*ROWS, (None, "more")])


def test_reads_prune_partitions_and_only_replaced_partitions_are_rewritten(
    daily, frame, setting
):
    setting("spark.sql.adaptive.enabled", False)
    assert count_files_read(daily.read(), daily) == 4
    assert (
        count_files_read(daily.read(DateSet.between(JAN2, JAN2).or_undated()), daily)
        == 2
    )
    files_before = set(daily.read().inputFiles())
    daily.replace_days([JAN1, JAN2], frame(SCHEMA, [(JAN1, "new")]))
    assert len(files_before & set(daily.read().inputFiles())) == 2
    assert daily.changed_days(since=1) == {JAN1, JAN2}


def test_failed_write_leaves_table_unchanged(daily, frame):
    error_expr = F.raise_error("lost").cast("string")
    failing_df = frame(SCHEMA, ROWS).repartition(2).withColumn("value", error_expr)
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        daily.overwrite(failing_df)
    with pytest.raises(ValueError, match="outside the replaced days"):
        daily.replace_days([JAN1], frame(SCHEMA, [(FEB1, "stray")]))
    assert collect_sorted_tuples(daily.read()) == ROWS


def test_concurrent_write_conflict_rejects_later_commit(daily, frame):
    def transform_with_concurrent_write(existing_df):
        daily.replace_days([FEB1], frame(SCHEMA, [(FEB1, "faster")]))
        return existing_df.limit(0)

    with pytest.raises(FileExistsError):
        daily.rewrite([JAN1], transform_with_concurrent_write)
    assert collect_sorted_tuples(daily.read()) == [*ROWS[:3], (FEB1, "faster")]


def test_append_preserves_existing_files(daily, frame):
    files_before = set(daily.read().inputFiles())
    daily.append(frame(SCHEMA, [(JAN1, "more")]))
    assert collect_sorted_tuples(daily.read(DateSet.of([JAN1]))) == [
        (JAN1, "a"),
        (JAN1, "more"),
    ]
    assert files_before < set(daily.read().inputFiles())


def test_missing_table_reads_as_empty_only_with_explicit_schema(spark, tmp_path):
    assert Table(spark, tmp_path / "t", schema=SCHEMA).read().isEmpty()
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path / "t").read()


def test_catalog_round_trip(spark, frame, tmp_path):
    assert read_table(spark, "published_rows") is None
    assert read_table(spark, str(tmp_path / "out")) is None
    save_table(frame(SCHEMA, ROWS), "published_rows", str(tmp_path / "out"))
    assert collect_sorted_tuples(read_table(spark, "published_rows")) == ROWS
    assert collect_sorted_tuples(read_table(spark, str(tmp_path / "out"))) == ROWS
