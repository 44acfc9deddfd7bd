"""Find near-duplicate documents with circulant MinHash (Li and Li, "C-MinHash", 2021).

Classic MinHash needs one permutation per signature coordinate. C-MinHash needs only two: the first
permutes the shingles, and the second is circularly shifted by one position per coordinate. This
keeps all coordinate values for a shingle contiguous in memory.

LSH banding of the signatures generates candidates, which are verified on the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.batches import Batches, Rows, map_batches
from spokehouse.llm.documents import DOCUMENT_KEY, document_key, select_id_and_text
from spokehouse.llm.linking import (
    SKETCH_DTYPE,
    SimilarityStrategy,
    threshold_to_fraction,
    cluster_by_similarity,
)
from spokehouse.llm.words import (
    SPLIT_ON_WHITESPACE,
    combine_hashes,
    hash_words,
    sorted_unique,
)

_UNIVERSE_BITS = 22
_SHINGLE_BATCH_SIZE = 512

# Screening rejects a pair if its signature agreement is more than this many standard deviations
# below the expected agreement at the similarity threshold.
_SCREENING_DEVIATIONS = 5


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH settings. The defaults miss 2 in 100,000 pairs at the threshold, fewer above."""

    shingle_words: int = 5
    threshold: float = 0.75
    bands: int = 40
    band_rows: int = 5
    block_size: int = 128
    seed: int = 0

    def shingles(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield sorted, distinct 64-bit shingle hashes per text. A short text is one shingle."""
        for _, word_hashes in hash_words(texts, SPLIT_ON_WHITESPACE):
            width = max(min(self.shingle_words, len(word_hashes)), 1)
            count = len(word_hashes) - width + 1
            yield sorted_unique(
                combine_hashes([word_hashes[i : i + count] for i in range(width)])
            )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum permuted shingle value for each shift of the second permutation."""
        permutation, shifted = _generate_permutations(
            self.seed, self.bands * self.band_rows
        )
        indices = permutation[
            (shingles >> np.uint64(64 - _UNIVERSE_BITS)).view(np.int64)
        ]
        minima = np.full(shifted.shape[1], len(permutation), shifted.dtype)
        for start in range(0, len(indices), _SHINGLE_BATCH_SIZE):
            np.minimum(
                minima,
                shifted[indices[start : start + _SHINGLE_BATCH_SIZE]].min(0),
                out=minima,
            )
        return minima

    def band_buckets(self, nodes: DataFrame) -> DataFrame:
        """Return one (``node``, ``bucket``) row for each LSH band of each node."""
        width = self.band_rows * SKETCH_DTYPE.itemsize
        starts = F.explode(
            F.sequence(F.lit(1), F.lit(self.bands * width), F.lit(width))
        )
        bucket = F.xxhash64("start", F.substring("sketch", F.col("start"), width))
        return nodes.withColumn("start", starts).select("node", bucket.alias("bucket"))

    def comparison(self) -> SimilarityStrategy:
        """Build the strategy for :func:`spokehouse.llm.linking.cluster_by_similarity`."""
        threshold = threshold_to_fraction(self.threshold)
        expected = self.bands * self.band_rows * threshold
        min_agreement = expected - _SCREENING_DEVIATIONS * math.sqrt(
            expected * (1 - threshold)
        )
        return SimilarityStrategy(
            self.band_buckets,
            self.shingles,
            threshold,
            int(min_agreement),
            self.block_size,
        )


def find_near_duplicates(
    docs: DataFrame,
    settings: MinHash = MinHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    The full text is tokenized on ASCII whitespace, with A-Z lowercased. Documents are linked if
    the Jaccard similarity of their shingle sets is at least the threshold. ``component_id`` is the
    minimum id in the connected component, and the document with that id is flagged as ``kept``.

    Null or blank texts have no shingles and are never linked. Duplicate input rows each produce an
    output row. Null ids sort last and are kept only if their component has no other id. Other
    columns are ignored, and empty input returns no rows.
    """
    clusters = _cluster_documents(
        select_id_and_text(docs, id_column, text_column), settings
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return clusters.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        "component_id",
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: MinHash = MinHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` flags as ``kept``, with all their columns.

    Rows with the same id and text are deduplicated.
    """
    clusters = _cluster_documents(
        select_id_and_text(docs, id_column, text_column), settings
    )
    canonical = clusters.filter("doc_id <=> component_id").select("document")
    key = document_key(docs[id_column], docs[text_column])
    df = docs.select(key.alias("document"), F.struct(docs["*"]).alias("row"))
    return (
        df.dropDuplicates(["document"])
        .join(canonical, "document", "left_semi")
        .select("row.*")
    )


def _cluster_documents(docs: DataFrame, settings: MinHash) -> DataFrame:
    key = document_key(F.col("doc_id"), F.col("text"))
    contents = docs.select(key.alias("document"), F.col("text").alias("content"))
    schema = f"document {DOCUMENT_KEY}, digest binary, size long, sketch binary"
    sketches = map_batches(
        contents, partial(_compute_sketches, settings=settings), schema
    )
    return cluster_by_similarity(sketches, contents, settings.comparison())


def _compute_sketches(batches: Batches, settings: MinHash) -> Rows:
    for batch in batches:
        shingle_sets = settings.shingles(batch["content"])
        for document, shingles in zip(batch["document"].to_pylist(), shingle_sets):
            sketch = settings.signature(shingles).astype(SKETCH_DTYPE)
            yield document, xxhash.xxh3_128_digest(shingles), len(
                shingles
            ), sketch.tobytes()


@lru_cache(maxsize=1)
def _generate_permutations(seed: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first permutation and a sliding-window view of the second.

    Row ``i`` of the view holds the second permutation's value at ``i`` under each circular shift.
    """
    rng = np.random.default_rng(seed)
    universe = np.arange(1 << _UNIVERSE_BITS, dtype=np.int32)
    first = rng.permutation(universe)
    second = rng.permutation(universe)
    return first, sliding_window_view(
        np.concatenate([second, second[: length - 1]]), length
    )
