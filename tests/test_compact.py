"""Tests that shuffle optimizations (string packing and key prefiltering) preserve results."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from spokehouse.operators import sieve
from spokehouse.operators.cleaning import deduplicate_by_key
from spokehouse.operators.compact import (
    pack_strings,
    unpack_string,
    transform_with_packed_strings,
)
from tests.support import collect_sorted_tuples

# Synthetic test data: control characters and deliberately invalid UTF-8.
BYTE_STRINGS = [
    None,
    b"",
    b"\0",
    b"\1",
    b"\2",
    b"\2a",
    b"\2c",
    b"\3",
    b"a",
    b"a\0",
    b"a\1b",
    b"\xc3\xa9",
]
BYTE_STRINGS += [b"\xff", b"a\xe2", b"\xf0\1"]


@pytest.fixture
def texts(frame):
    df = frame("a binary, b binary", product(BYTE_STRINGS, repeat=2))
    return df.selectExpr(
        "string(a) AS a", "a AS a_bytes", "string(b) AS b", "b AS b_bytes"
    )


def test_packed_strings_round_trip_byte_for_byte(texts):
    shuffled_df = transform_with_packed_strings(texts, lambda df: df.repartition(3))
    assert shuffled_df.dtypes == texts.dtypes
    assert collect_sorted_tuples(
        shuffled_df.selectExpr("binary(a)", "binary(b)")
    ) == collect_sorted_tuples(texts, "a_bytes", "b_bytes")


def test_unescapes_only_strings_with_escape_sequences(frame):
    parts_df = frame("parts array<string>", [(["plain"],), (["\0"],), (["\2a"],)])
    # Substitute concat for replace so that any string taking the unescape branch gets longer.
    instrumented_expr = unpack_string("parts", 0).replace("replace(", "concat(")
    assert collect_sorted_tuples(
        parts_df.filter(f"length({instrumented_expr}) > length(parts[0])")
    ) == [(["\2a"],)]


def test_packed_strings_preserve_sort_order(texts):
    actual_df = texts.orderBy(F.expr(pack_strings(["a", "b"])))
    expected_df = texts.orderBy("a", "b")
    assert actual_df.drop("a", "b").collect() == expected_df.drop("a", "b").collect()


@pytest.mark.parametrize("words", [1, 8, 2**19])
def test_prefilter_preserves_deduplication_result_at_any_saturation(
    frame, monkeypatch, words
):
    monkeypatch.setattr(sieve, "_WORDS", words)
    df = frame("k int, v string", [(n % 700 or None, str(n % 3)) for n in range(900)])
    assert collect_sorted_tuples(
        deduplicate_by_key(df, ["k"], sieve=True)
    ) == collect_sorted_tuples(deduplicate_by_key(df, ["k"]))
