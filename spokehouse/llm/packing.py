"""Pack tokenized documents into training sequences by best-two-fit (Friesen and Langston, 1991).

Each sequence is filled greedily with the longest piece that still fits. If space remains, its
shortest piece is swapped for the two unpacked pieces that best fill the resulting space.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.batches import Batches, Rows, map_batches, map_groups
from spokehouse.llm.documents import select_id_and_text
from spokehouse.llm.tokens import TOKEN_DTYPE, encode

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# Estimated per-row overhead in a pool, excluding the text.
_ROW_BYTES = 256


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    capacity: int = 2048,
    *,
    pool_bytes: int = 8 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack each document's token ids plus ``end_id`` into sequences of up to ``capacity`` tokens.

    Only longer documents are split: the first piece holds the remainder and the rest are full.
    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (within the document), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and ``offset`` (within the sequence).

    Pieces are hash-partitioned into pools of about ``pool_bytes`` of text, each packed by one task.
    Each pool therefore follows the corpus's length distribution and wastes about half of its last
    sequence.

    Null or empty text is encoded as just ``end_id``. Every row is packed, even with a null id, and
    duplicate rows are spread across pools. Ties in piece length go to the smaller id.
    Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    texts = select_id_and_text(docs, id_column, text_column)
    row_size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + _ROW_BYTES
    n_pools = math.ceil((texts.agg(F.sum(row_size)).first()[0] or 1) / pool_bytes)

    tokenize = partial(
        _tokenize_and_split, vocabulary=vocabulary, end_id=end_id, capacity=capacity
    )
    pieces = map_batches(texts, tokenize, f"{_PIECE_SCHEMA}, checksum long, copy int")
    pool = F.pmod(F.xxhash64("doc_id", "piece", "checksum", "copy"), F.lit(n_pools))
    return map_groups(
        pieces.withColumn("pool", pool),
        ["pool"],
        partial(_pack_pool, capacity=capacity),
        f"{_PIECE_SCHEMA}, sequence_id long, offset long",
        order=["doc_id", "piece", "checksum"],
        numbered=True,
    )


def join_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate :func:`pack_documents` rows by sequence: ``doc_ids``, ``lengths`` and ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    grouped = pieces.groupBy("sequence_id").agg(parts.alias("parts"))
    return grouped.select(
        "sequence_id",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield bins of indices into ``lengths``. Each length must be between 1 and ``capacity``."""
    unpacked = _LengthIndex(lengths, capacity)
    while unpacked.longest_within(capacity):
        items, remaining = [], capacity
        while length := unpacked.longest_within(remaining):
            items.append(unpacked.take(length))
            remaining -= length
        shortest = lengths[items[-1]]
        # Swapping out a bin's only piece gains nothing, since it would still need its own bin.
        if len(items) > 1 and (
            pair := unpacked.best_pair(shortest + 1, shortest + remaining)
        ):
            evicted = items.pop()
            items.extend(map(unpacked.take, pair))
            unpacked.put(evicted, shortest)
        yield items


class _LengthIndex:
    """Index of items by length. A bitset of lengths and its reverse find a pair with one AND."""

    def __init__(self, lengths: Sequence[int], capacity: int):
        self._capacity = capacity
        self._items: dict[int, list[int]] = defaultdict(list)
        self._present = self._mirrored = 0
        for item in reversed(range(len(lengths))):
            self.put(item, lengths[item])

    def put(self, item: int, length: int) -> None:
        if not self._items[length]:
            self._toggle(length)
        self._items[length].append(item)

    def take(self, length: int) -> int:
        if len(self._items[length]) == 1:
            self._toggle(length)
        return self._items[length].pop()

    def longest_within(self, limit: int) -> int:
        """Return the largest available length up to ``limit``, or 0 if there is none."""
        return max((self._present & ((2 << limit) - 1)).bit_length() - 1, 0)

    def best_pair(self, min_total: int, max_total: int) -> tuple[int, int] | None:
        """Find two available lengths with the largest sum in range; ties go to the closest pair."""
        for total in range(max_total, min_total - 1, -1):
            matches = self._present & (self._mirrored >> (self._capacity - total))
            half = total // 2
            if total % 2 == 0 and len(self._items[half]) < 2:
                half -= 1
            if matches := matches & ((2 << half) - 1):
                shorter = matches.bit_length() - 1
                return total - shorter, shorter
        return None

    def _toggle(self, length: int) -> None:
        self._present ^= 1 << length
        self._mirrored ^= 1 << (self._capacity - length)


def _tokenize_and_split(
    batches: Batches, vocabulary: str, end_id: int, capacity: int
) -> Rows:
    occurrences: Counter = Counter()
    for batch in batches:
        encoded = encode(batch["text"], vocabulary, end_id)
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
            checksum = zlib.crc32(ids)
            occurrences[doc_id, checksum] += 1
            salt = checksum, occurrences[doc_id, checksum]
            # Downcast token ids to the smallest dtype that fits to reduce shuffle size.
            ids = ids.astype(np.min_scalar_type(ids.max()))
            ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
            for piece, (start, end) in enumerate(pairwise([0, *ends])):
                yield doc_id, piece, start, end - start, ids[start:end].tobytes(), *salt


def _pack_pool(pool: pa.RecordBatch, capacity: int) -> Rows:
    doc_ids, pieces, starts, lengths = (
        pool[name].to_pylist() for name in ("doc_id", "piece", "start", "length")
    )
    ids = pool["ids"]
    first_sequence_id = pool["pool"][0].as_py() << 32
    for sequence_id, items in enumerate(
        best_two_fit(lengths, capacity), first_sequence_id
    ):
        offset = 0
        for item in items:
            buffer = ids[item].as_py()
            tokens = np.frombuffer(buffer, f"u{len(buffer) // lengths[item]}").astype(
                TOKEN_DTYPE
            )
            piece = (
                doc_ids[item],
                pieces[item],
                starts[item],
                lengths[item],
                tokens.tobytes(),
            )
            yield *piece, sequence_id, offset
            offset += lengths[item]
