"""Tests for the deduplication, merge and SCD Type 2 DataFrame operators."""

import pytest

from spokehouse.operators.cleaning import deduplicate_by_key, normalize_columns
from spokehouse.operators.history import ExtractWindow, describe_changes, update_history
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.merging import conditional_merge, upsert_by_key
from tests.support import parse_timestamp, collect_sorted_tuples

FIRST = parse_timestamp("1970-01-01 00:00:01")
SECOND = parse_timestamp("1970-01-01 00:00:02")
KEY_VALUE_SCHEMA = "k string, v string"


@pytest.fixture
def history(frame):
    return update_history(
        None,
        frame(KEY_VALUE_SCHEMA, [("A", "1"), ("B", None), ("C", "3")]),
        ["k"],
        FIRST,
    )


@pytest.fixture
def source(frame):
    return frame(KEY_VALUE_SCHEMA, [("A", "1"), ("B", "2"), ("D", "4")])


def test_update_expires_changed_rows_and_retains_missing_keys(history, source):
    updated_df = update_history(history, source, ["k"], SECOND)
    assert collect_sorted_tuples(updated_df) == [
        ("A-1000", "A", "1", FIRST, None, True),
        ("B-1000", "B", None, FIRST, SECOND, False),
        ("B-2001", "B", "2", SECOND, None, True),
        ("C-1000", "C", "3", FIRST, None, True),
        ("D-2000", "D", "4", SECOND, None, True),
    ]
    assert collect_sorted_tuples(
        update_history(updated_df, source, ["k"], parse_timestamp("2020-01-01"))
    ) == collect_sorted_tuples(updated_df)


def test_missing_keys_can_be_dropped(history, source):
    updated_df = update_history(history, source, ["k"], SECOND, drop_missing=True)
    assert collect_sorted_tuples(
        updated_df.filter("scd_is_current"), "k", "v"
    ) == collect_sorted_tuples(source)


def test_change_is_detected_when_any_current_row_differs(frame):
    history_df = update_history(
        None,
        frame(KEY_VALUE_SCHEMA, [("A", "1"), ("A", None), ("A", "1")]),
        ["k"],
        FIRST,
    )
    source_df = frame(KEY_VALUE_SCHEMA, [("A", "1")])
    assert collect_sorted_tuples(describe_changes(source_df, history_df, ["k"])) == [
        ("A", "changed", "v", 3)
    ]
    assert (
        update_history(history_df, source_df, ["k"], SECOND)
        .filter("scd_is_current")
        .count()
        == 1
    )


def test_schema_evolution_tracks_added_columns_and_retains_dropped_columns(
    frame, history
):
    evolved_df = frame("k string, w string", [("A", None), ("C", "new")])
    updated_df = update_history(history, evolved_df, ["k"], SECOND)
    assert collect_sorted_tuples(updated_df, "k", "v", "w", "scd_is_current") == [
        ("A", "1", None, True),
        ("B", None, None, True),
        ("C", None, "new", True),
        ("C", "3", None, False),
    ]


def test_key_only_source_leaves_history_unchanged(history):
    assert collect_sorted_tuples(
        update_history(history, history.select("k"), ["k"], SECOND)
    ) == collect_sorted_tuples(history)


def test_update_requires_key_columns(history, source):
    with pytest.raises(ValueError, match="key"):
        update_history(history, source, [], SECOND)


def test_extract_window_compares_parsed_timestamps(frame):
    window = ExtractWindow.of("start time", "2019-01-31T00:00:00.5Z", 1)
    expected = {
        "2019-01-31 00:00:00.4": "before",
        "2019-01-31 10:00:00.0000": "inside",
        "2019-02-01T00:00:00.0004Z": "inside",
        "2019-02-01 00:00:00.001": "after",
        None: "unreadable",
    }
    df = normalize_columns(frame("`start time` string", zip(expected)))
    assert dict(window.with_side(df).collect()) == expected


@pytest.mark.parametrize(
    "parts", [(None, FIRST, 1), ("t", None, 1), ("t", FIRST, 0), ("t", FIRST, None)]
)
def test_extract_window_is_none_when_any_parameter_is_unset(parts):
    assert ExtractWindow.of(*parts) is None


def test_deduplication_breaks_ties_in_column_order(frame):
    rows = [(1, "z", "z", 1), (1, None, "z", 2), (1, "a", None, 2), (1, "a", "b", 2)]
    rows += [(None, "", "", 0)]
    ranked_df = frame("k int, `a.1` string, b string, rank int", rows)
    assert collect_sorted_tuples(deduplicate_by_key(ranked_df, ["k"], ["rank"])) == [
        (None, "", "", 0),
        (1, "a", "b", 2),
    ]


def test_deduplication_raises_when_pruned_column_is_read(frame):
    df = frame("k int, a int, b int, c int", [(1, 2, 0, 0), (1, 1, 9, 9)])
    deduplicated_df = deduplicate_by_key(df, ["k"], needed=["b"])
    assert collect_sorted_tuples(deduplicated_df, "a", "b") == [(2, 0)]
    with pytest.raises(Exception, match="c is used, but was not listed as needed"):
        deduplicated_df.collect()


def test_upsert_replaces_all_matched_rows_and_preserves_unmatched_duplicates(frame):
    target_df = frame(
        KEY_VALUE_SCHEMA, [("A", "1"), ("A", "2"), ("B", "3"), ("B", "3")]
    )
    merged_df = upsert_by_key(
        target_df, frame(KEY_VALUE_SCHEMA, [("A", None), ("C", "4")]), ["k"]
    )
    assert collect_sorted_tuples(merged_df) == [
        ("A", None),
        ("B", "3"),
        ("B", "3"),
        ("C", "4"),
    ]


@pytest.mark.parametrize(
    ("null_safe", "filled"), [(False, (2, None, 1, "old")), (True, (2, 80, 2, "old"))]
)
def test_merge_updates_only_when_compared_columns_differ(frame, null_safe, filled):
    schema = "k int, humidity int, pressure int, name string"
    target_df = frame(
        schema, [(None, 70, 1, "old"), (1, 70, 1, "old"), (2, None, 1, "old")]
    )
    source_df = frame(
        schema, [(key, 70 if key == 1 else 80, 2, "new") for key in (None, 1, 2, 3)]
    )
    update_columns = ["humidity", "pressure"]
    merged_df = conditional_merge(
        target_df, source_df, ["k"], ["humidity"], update_columns, null_safe=null_safe
    )
    assert collect_sorted_tuples(merged_df) == [
        (None, 80, 2, "old"),
        (1, 70, 1, "old"),
        filled,
        (3, 80, 2, "new"),
    ]


def test_lookup_join_rejects_mismatched_key_types(frame):
    with pytest.raises(TypeError, match="differ in type"):
        lookup_join(frame("k int", [(1,)]), frame("k bigint", [(1,)]), ["k"])
