"""Bloom filtering to avoid shuffling rows that a join or deduplication cannot affect.

The relevant keys are hashed into a size-bounded Bloom filter, which is broadcast. A row whose bits
are not set cannot have any of those keys. The remaining rows are candidates for the exact
operation, and all rows with the same key go to the same output. Many millions of keys raise the
false positive rate, but never change the result.

Each output rescans ``rows``, so the input should come from stored data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.names import quote_identifiers

# Maximum Bloom filter size in 64-bit words (4 MB).
_WORDS = 2**19


def split_by_candidate_keys(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key may be in ``table`` and the rest. Key types must match."""
    return _split_by_hashes(rows, keys, _hash_keys(table, keys))


def split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key may be duplicated and those whose key is unique."""
    return _split_by_hashes(
        rows,
        keys,
        _hash_keys(rows, keys).groupBy("_hash").count().filter("`count` > 1"),
    )


def _hash_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.selectExpr(f"xxhash64({quote_identifiers(keys)}) AS _hash")


def _split_by_hashes(
    rows: DataFrame, keys: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    word_index = F.expr(f"pmod(shiftright(_hash, 12), {_WORDS})")
    bit_mask = "(shiftleft(1L, int(_hash & 63)) | shiftleft(1L, int(shiftright(_hash, 6) & 63)))"
    bloom_filter = hashes.groupBy(word_index.alias("_word")).agg(
        F.expr(f"bit_or({bit_mask}) AS _bits")
    )
    hashed = rows.selectExpr("*", f"xxhash64({quote_identifiers(keys)}) AS _hash")
    joined = hashed.join(
        F.broadcast(bloom_filter), word_index == F.col("_word"), "left"
    )
    is_candidate = F.expr(f"(_bits & {bit_mask}) <=> {bit_mask}")
    temp_columns = ("_hash", "_word", "_bits")
    return joined.filter(is_candidate).drop(*temp_columns), joined.filter(
        ~is_candidate
    ).drop(*temp_columns)
