"""Approximate maximum inner product search using an LSH forest.

Each tree is a sorted array of long random-projection hashes (Bawa, Condie and Ganesan, "LSH
Forest", 2005). A query descends each tree to its longest matching prefix. The prefix is then
shortened one bit at a time across all trees until there are enough candidates to rank exactly.

Vectors are hash-partitioned into shards of bounded size, each with its own forest, and queries are
replicated to every shard. The candidate count is calibrated per shard against brute-force search.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.llm.batches import (
    Batches,
    Rows,
    concatenated_ranges,
    repartition_round_robin,
    map_batches,
    runs,
)
from spokehouse.operators.cleaning import deduplicate_by_key
from spokehouse.session import checkpoint

# Pairs of (query index within its batch, candidate row indices within the shard).
Candidates = Iterator[tuple[int, np.ndarray]]

_HASH_BITS = 32
_VECTOR_BATCH_SIZE = 512
_QUERY_BATCH_SIZE = 32

# Well above the rounding error of an inner product, relative to the two vectors' norms.
_ROUNDING_TOLERANCE = 1e-10


@dataclass(frozen=True)
class ForestSettings:
    """LSH forest settings. Each shard has ``trees`` trees and about ``shard_values`` components.

    Up to ``probes`` rows per shard are sampled as calibration queries. Every query retrieves as
    many candidates as those samples need to reach the target ``recall``.
    """

    trees: int = 128
    recall: float = 0.97
    probes: int = 64
    shard_values: int = 1 << 20
    seed: int = 0


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k``: ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    The score is the inner product in double precision, and ties go to the smaller id. A query never
    matches the row with its own id or vectors of a different dimension. If there are fewer than
    ``k`` candidates, all are returned.

    Rows are dropped if the id is null or the vector is null, empty, zero or has a null or
    non-finite component. Rows are deduplicated by id, keeping the greatest vector. Other columns
    are ignored, and the result is empty if either input is empty.
    """
    corpus, valid_queries = (
        _select_valid_vectors(df, id_column, vector_column) for df in (vectors, queries)
    )
    n_shards = F.ceil(F.sum("dimension") / settings.shard_values).alias("shards")
    shard_counts = checkpoint(corpus.groupBy("dimension").agg(n_shards))

    def assign_shards(df: DataFrame, is_query: bool) -> DataFrame:
        all_shards = F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1))
        shard = all_shards if is_query else F.pmod(F.xxhash64("id"), F.col("shards"))
        joined = deduplicate_by_key(df, ["id"]).join(shard_counts, "dimension")
        return joined.withColumn("shard", shard).withColumn("is_query", F.lit(is_query))

    sharded = assign_shards(corpus, False).unionByName(
        assign_shards(valid_queries, True)
    )
    hits = map_batches(
        repartition_round_robin(sharded, "shard").sortWithinPartitions(
            "dimension", "shard", "is_query", "id"
        ),
        partial(_search_shards, k=k, settings=settings),
        "query_id long, vec_id long, score double",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class Forest:
    """LSH forest index for one shard. ``ids`` must be ascending and aligned with ``vectors``."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, k: int, settings: ForestSettings
    ):
        self._ids = ids
        self._vectors = vectors
        self._k = k
        self._longest = np.linalg.norm(vectors, axis=1).max()
        rng = np.random.default_rng(settings.seed)
        shape = vectors.shape[1] + 1, settings.trees * _HASH_BITS
        self._planes = rng.standard_normal(shape, np.float32)

        # Append a coordinate that gives all rows the same norm, so that a small angle to a query
        # means a large inner product (Neyshabur and Srebro, 2015).
        scaled = vectors / np.abs(vectors).max()
        squared_norms = np.square(scaled).sum(axis=1, keepdims=True)
        hashes = self._hash(
            np.hstack([scaled, np.sqrt(squared_norms.max() - squared_norms)])
        ).T
        order = np.argsort(hashes, axis=1)
        self._strings = np.take_along_axis(hashes, order, axis=1).ravel()
        self._rows = order.astype(np.int32).ravel()
        probes = rng.permutation(len(ids))[: settings.probes]
        self.wanted = self._calibrate(hashes.astype(np.uint32), probes, settings.recall)

    def search(self, ids: np.ndarray, queries: np.ndarray) -> Rows:
        """Yield ``(query_id, vec_id, score)`` for each query's top ``k`` matches."""
        for i, shortlist in self._shortlists(
            queries, self._candidates(queries, self.wanted)
        ):
            rows, scores = self._best(int(ids[i]), queries[i], shortlist)
            for vec_id, score in zip(self._ids[rows].tolist(), scores.tolist()):
                yield int(ids[i]), vec_id, score

    def _hash(self, vectors: np.ndarray) -> np.ndarray:
        """Hash each vector per tree, prefixing the tree index so all trees sort as one array."""
        chunks = np.array_split(
            vectors.astype(np.float32), -(-len(vectors) // _VECTOR_BATCH_SIZE)
        )
        bits = np.vstack(
            [np.packbits(chunk @ self._planes > 0, axis=1) for chunk in chunks]
        )
        hashes = bits.view(">u4").astype(np.int64)
        return hashes | np.arange(hashes.shape[1]) << _HASH_BITS

    def _hash_queries(self, queries: np.ndarray) -> np.ndarray:
        """Hash queries with the extra coordinate set to 0, leaving inner products unaffected."""
        directions = queries / np.abs(queries).max(axis=1, keepdims=True)
        return self._hash(np.pad(directions, [(0, 0), (0, 1)]))

    def _descend(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's longest prefix match length by checking its two sorted neighbours."""
        pos = np.searchsorted(self._strings, hashes)
        left, right = (
            self._strings.take(pos + offset, mode="clip") ^ hashes for offset in (-1, 0)
        )
        return _HASH_BITS - np.frexp(np.minimum(left, right))[1]

    def _candidates(self, queries: np.ndarray, min_candidates: int) -> Candidates:
        """Yield each query's index and rows for the longest prefixes with ``min_candidates``."""
        hashes = self._hash_queries(queries)
        depths = self._descend(hashes)
        pending = np.ones(len(queries), bool)
        for depth in range(depths.max(), -1, -1):
            active = (depths >= depth) & pending[:, None]
            suffix_mask = (1 << _HASH_BITS - depth) - 1
            starts = np.zeros_like(hashes)
            ends = np.zeros_like(hashes)
            starts[active] = np.searchsorted(
                self._strings, hashes[active] & ~suffix_mask
            )
            ends[active] = np.searchsorted(
                self._strings, hashes[active] | suffix_mask, "right"
            )
            for query_idx in np.flatnonzero(
                (ends - starts).sum(axis=1) >= min_candidates
            ):
                leaves = concatenated_ranges(
                    starts[query_idx], ends[query_idx] - starts[query_idx]
                )
                is_candidate = np.zeros(len(self._ids), bool)
                is_candidate[self._rows[leaves]] = True
                if np.count_nonzero(is_candidate) >= min_candidates:
                    pending[query_idx] = False
                    yield query_idx, np.flatnonzero(is_candidate)

    def _shortlists(self, queries: np.ndarray, candidates: Candidates) -> Candidates:
        """Prune each query's candidates to its possible top ``k``, allowing for a self-match.

        Fetching vectors costs more than multiplying them, so queries are scored in small batches.
        """
        for batch in batched(candidates, _QUERY_BATCH_SIZE):
            fetch_mask = np.zeros(len(self._ids), bool)
            for _, rows in batch:
                fetch_mask[rows] = True
            products = (
                queries[[query_idx for query_idx, _ in batch]]
                @ self._vectors[fetch_mask].T
            )
            row_to_column = np.cumsum(fetch_mask) - 1
            for (query_idx, rows), scores in zip(batch, products):
                scores = scores[row_to_column[rows]]
                kth = max(len(rows) - self._k - 1, 0)
                tolerance = (
                    _ROUNDING_TOLERANCE
                    * self._longest
                    * np.linalg.norm(queries[query_idx])
                )
                yield query_idx, rows[
                    ~(scores < np.partition(scores, kth)[kth] - tolerance)
                ]

    def _best(
        self, query_id: int, query: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        rows = rows[self._ids[rows] != query_id]
        # Unlike BLAS, einsum rounds every row the same way, so equal vectors tie exactly.
        scores = np.einsum("ij,j->i", self._vectors[rows], query)
        order = np.argsort(-scores, kind="stable")[: self._k]
        return rows[order], scores[order]

    def _calibrate(self, hashes: np.ndarray, probes: np.ndarray, recall: float) -> int:
        """Estimate the candidate count needed to reach the target ``recall``.

        A true neighbour is found if that count exceeds the number of rows with a longer prefix.
        """
        queries = self._vectors[probes]
        required_counts = [0]
        query_hashes = self._hash_queries(queries).astype(hashes.dtype)
        all_candidates = enumerate([np.arange(len(self._ids))] * len(probes))
        for probe, shortlist in self._shortlists(queries, all_candidates):
            neighbours, _ = self._best(
                self._ids[probes[probe]], queries[probe], shortlist
            )
            _, suffix_bits = np.frexp(
                (hashes ^ query_hashes[probe, :, None]).min(axis=0)
            )
            required_counts.extend(
                (suffix_bits < suffix_bits[neighbours, None]).sum(axis=1) + 1
            )
        n_candidates = int(np.quantile(required_counts, recall, method="higher"))
        return min(max(n_candidates, 4 * self._k), len(self._ids))


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vector = df[vector_column]
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        df[id_column].isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    return df.filter(is_valid).select(
        df[id_column].cast("long").alias("id"),
        vector.alias("vector"),
        F.size(vector).alias("dimension"),
    )


def _search_shards(batches: Batches, k: int, settings: ForestSettings) -> Rows:
    """Index each shard's vectors, which must arrive first, then stream its queries."""
    current_shard, buffered, forest = None, [], None
    for (*shard, is_query), batch in runs(batches, ["dimension", "shard", "is_query"]):
        if shard != current_shard:
            current_shard, buffered, forest = shard, [], None
        if not is_query:
            buffered.append(batch)
        elif buffered:
            forest = forest or Forest(
                *_as_arrays(pa.concat_batches(buffered)), k, settings
            )
            for start in range(0, len(batch), _VECTOR_BATCH_SIZE):
                yield from forest.search(
                    *_as_arrays(batch.slice(start, _VECTOR_BATCH_SIZE))
                )


def _as_arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    components = np.asarray(batch["vector"].flatten(), np.float64)
    return np.asarray(batch["id"]), components.reshape(len(batch), -1)
