"""Tests for reading CSV landing files. The malformed lines and edge-case strings are synthetic."""

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spokehouse.sources.csv_files import read_csv
from spokehouse.sources.landing import LandingZone
from spokehouse.sources.replay import export_csv, restore_files
from tests.support import sort_rows, collect_sorted_tuples, write_csv

SPECIAL_CHARACTERS = "a \",\\\t'#é🚲"

# Every example runs Spark jobs, so shrinking a failure would take minutes.
FEW_EXAMPLES = settings(
    max_examples=4, deadline=None, derandomize=True, phases=[Phase.generate]
)


def text_pairs_strategy(alphabet: str):
    text = st.text(alphabet, max_size=6)
    return st.lists(st.tuples(text, text), min_size=60, max_size=80)


def normalize_csv_rows(rows):
    return sort_rows(tuple(value or None for value in row) for row in rows)


def records(spark, folder, *columns, multiline=False) -> list[tuple]:
    landing = LandingZone(spark, str(folder), required=["a"])
    headers = landing.headers(landing.files())
    with landing.records(headers, ["a", "b_c"], multiline=multiline) as df:
        return collect_sorted_tuples(df, *columns)


@FEW_EXAMPLES
@given(rows=text_pairs_strategy(SPECIAL_CHARACTERS))
def test_csv_round_trips_through_landing_zone(spark, tmp_path_factory, rows):
    landing_dir = tmp_path_factory.mktemp("landing")
    write_csv(
        landing_dir / "f.csv", [{"a": a, "b c": b} for a, b in rows], ["b c", "a"]
    )
    assert records(spark, landing_dir, "a", "b_c") == normalize_csv_rows(rows)


@FEW_EXAMPLES
@given(rows=text_pairs_strategy(SPECIAL_CHARACTERS + "\r\n"))
def test_export_round_trips_multiline_fields(spark, frame, tmp_path_factory, rows):
    target = tmp_path_factory.mktemp("exports") / "new"
    export_dir = export_csv(
        frame("a string, `b c` string", rows), F.length("a"), str(target)
    )
    assert records(spark, export_dir, "a", "b_c", multiline=True) == normalize_csv_rows(
        rows
    )


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "sub").mkdir()
    (tmp_path / "1.csv").write_text(
        '﻿x,a,a\n1,2,3\n\nx,a,a\n1,2\n1,2,"3\n1,5"6, ', "utf-8"
    )
    (tmp_path / "sub" / "2 +%.csv").write_text("b c,A\n1,2\n")
    assert records(spark, tmp_path, "reject_reason", "file_path", "line", "a") == [
        (None, "1.csv", None, "2"),
        (None, "1.csv", None, '5"6'),
        (None, "1.csv", "x,a,a", "a"),
        ("malformed_record", "1.csv", "1,2", "2"),
        ("malformed_record", "1.csv", '1,2,"3', None),
        ("rejected_file", "sub/2 +%.csv", "1,2", None),
        ("rejected_file", "sub/2 +%.csv", "b c,A", None),
    ]


def test_header_is_skipped_once_when_file_spans_partitions(spark, setting, tmp_path):
    setting("spark.sql.files.maxPartitionBytes", 2000)
    rows = [(str(i), "x" * (i % 9 + 1)) for i in range(1500)]
    write_csv(tmp_path / "big.csv", [{"a": a, "b c": b} for a, b in rows], ["b c", "a"])
    landing = LandingZone(spark, str(tmp_path), ["a"])
    assert landing.lines().rdd.getNumPartitions() > 5
    assert records(spark, tmp_path, "a", "b_c") == sorted(rows)
    assert collect_sorted_tuples(landing.validate(["a", "z"])) == [
        ("big.csv", True, "z", "b_c", 0, 0, 1500)
    ]


def test_repeated_header_lines_are_read_as_records(spark, tmp_path):
    for name in "123":
        (tmp_path / f"{name}.csv").write_text("a\n" * int(name) + name)
    assert records(spark, tmp_path, "a") == list(zip("123aaa"))


def test_preserves_text_after_closing_quote_with_or_without_escape(spark, tmp_path):
    (tmp_path / "f.csv").write_text('a\n"a"b"c\n"a\\,"b"c\\d\n')
    assert records(spark, tmp_path, "a") == [('a,b"c\\d',), ('ab"c',)]


def test_hidden_and_special_character_paths_are_read_or_reported(spark, tmp_path):
    for path in (
        "_late/a.csv",
        "x/.b.csv",
        "x/2019-05-06T10:00_trips.csv",
        "_day=1/c.csv",
    ):
        write_csv(tmp_path / path, [{"a": "1"}], ["a"])
    (tmp_path / "_SUCCESS").touch()
    assert records(spark, tmp_path, "file_path", "reject_reason") == [
        ("_day=1/c.csv", None),
        ("_late/a.csv", "hidden_file"),
        ("x/.b.csv", "hidden_file"),
        ("x/2019-05-06T10:00_trips.csv", None),
    ]
    validation_df = LandingZone(spark, str(tmp_path), ["a"]).validate(["a"])
    assert (
        collect_sorted_tuples(validation_df, "accepted", "good_records")
        == [(False, 0)] * 2 + [(True, 1)] * 2
    )


def test_long_quoted_field_is_not_truncated(spark, tmp_path):
    text = 'a"\\,' * 100_000
    write_csv(tmp_path / "long.csv", [{"a": text}], ["a"])
    assert records(spark, tmp_path, "a") == [(text,)]


def test_read_csv_adds_filename_and_rejects_mismatched_headers(spark, tmp_path):
    write_csv(tmp_path / "x=1" / "one two.csv", [{"a b": "1"}], ["a b"])
    write_csv(tmp_path / "notes.txt", [{"other": "2"}], ["other"])
    df = read_csv(spark, tmp_path, glob="*.csv", file_column="file")
    assert [row.asDict() for row in df.collect()] == [
        {"a_b": "1", "file": "one two.csv"}
    ]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, tmp_path).collect()


def test_archived_paths_are_restored_inside_landing_directory(spark, frame, tmp_path):
    paths = sorted(["../x.csv", "_late/.a.csv", "a", "a/b:c.csv", "long" * 100])
    archived_rows = [
        (path, line_no, text)
        for path in paths
        for line_no, text in enumerate(["a", path])
    ]
    lines_df = frame(
        "file_path string, line_no bigint, line_text string", archived_rows
    )
    landing_dir = restore_files(lines_df, str(tmp_path / "landing"))
    assert records(spark, landing_dir, "file_path", "a") == list(zip(paths, paths))
    assert [path.name for path in tmp_path.iterdir()] == ["landing"]


def test_large_files_are_restored_by_separate_tasks(spark, setting, tmp_path):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    setting("spark.sql.shuffle.partitions", 16)
    lines_df = spark.range(1200).selectExpr(
        "id % 12 || '.csv' AS file_path", "id AS line_no", "string(id) AS line_text"
    )
    restore_files(lines_df, str(tmp_path / "landing"))
    files = list(tmp_path.glob("landing/file=*/part-*"))
    assert len({file.name.split("-")[1] for file in files}) == 12
    restored = sorted(list(map(int, file.read_text().split())) for file in files)
    assert restored == [list(range(start, 1200, 12)) for start in range(12)]
