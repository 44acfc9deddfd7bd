"""Split texts into words and hash them, using vectorized operations on chunks of input."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from spokehouse.llm.batches import concatenated_ranges, iter_utf8_chunks

# Spark regex for a word: a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_PORTION_BYTES = 1 << 19
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# SplitMix64 constants: the increment and the two multipliers.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _make_translation_table(separators: str) -> bytes:
    source = string.ascii_uppercase + separators
    target = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(source.encode(), target.encode())


# Both translation tables lowercase A-Z; they differ only in their word separators.
SPLIT_ON_WHITESPACE = _make_translation_table(string.whitespace)
SPLIT_ON_PUNCTUATION = _make_translation_table(string.whitespace + string.punctuation)


def hash_words(
    texts: pa.Array, translation_table: bytes
) -> Iterator[tuple[bytes, np.ndarray]]:
    """Yield each UTF-8 text with its 64-bit word hashes, in order. Nulls are treated as empty."""
    return (
        (text, words)
        for text, words, _ in hash_words_and_stems(texts, translation_table, ())
    )


def hash_words_and_stems(
    texts: pa.Array, translation_table: bytes, stem_lengths: Sequence[int]
) -> Iterator[tuple[bytes, np.ndarray, list[np.ndarray]]]:
    """Like :func:`hash_words`, plus an array of stem hashes for each length in ``stem_lengths``.

    A stem is a word prefix of the given length in bytes; shorter words are skipped.
    """
    for chunk in iter_utf8_chunks(texts, _PORTION_BYTES):
        data = b" ".join([b"", *chunk, b" " * 8]).translate(translation_table)
        in_word = np.frombuffer(data, np.uint8) != ord(" ")
        word_bounds = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = word_bounds[0::2]
        ends = word_bounds[1::2]
        text_bounds = np.cumsum([1, *(len(text) + 1 for text in chunk)])
        hashes = [_split_by_text(_hash_spans(data, starts, ends), starts, text_bounds)]
        for length in stem_lengths:
            stem_starts = starts[ends - starts >= length]
            # Invert the bits so a stem does not collide with an identical whole word.
            hashes.append(
                _split_by_text(
                    ~_hash_spans(data, stem_starts, stem_starts + length),
                    stem_starts,
                    text_bounds,
                )
            )
        for text, words, *stems in zip(chunk, *hashes):
            yield text, words, stems


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def combine_hashes(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Combine equal-length hash columns into one hash per row. Column order matters."""
    combined = columns[0]
    for column in columns[1:]:
        combined = combined * _INCREMENT + column
    return combined


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]


def _split_by_text(
    values: np.ndarray, starts: np.ndarray, bounds: np.ndarray
) -> list[np.ndarray]:
    """Split ``values`` into one array per text, based on where ``starts`` fall in ``bounds``."""
    return [
        values[first:last]
        for first, last in pairwise(starts.searchsorted(bounds).tolist())
    ]


def _hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span by summing its 8-byte blocks, each mixed with the span's remaining length."""
    if not len(starts):
        return np.empty(0, np.uint64)
    block_counts = (ends - starts + 7) >> 3
    block_idx = concatenated_ranges(np.zeros_like(block_counts), block_counts)
    offsets = np.repeat(starts, block_counts) + 8 * block_idx
    remaining = np.repeat(ends, block_counts) - offsets
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    values = uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    block_hashes = mix64(values + remaining.view(np.uint64) * _INCREMENT)
    return np.add.reduceat(block_hashes, np.cumsum(block_counts) - block_counts)
