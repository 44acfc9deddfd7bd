"""Tests comparing prefix forest nearest-neighbour search with brute-force search."""

import numpy as np
import pytest

from spokehouse.llm.prefix_forest import Forest, ForestSettings, find_nearest_neighbours
from spokehouse.llm.queries import read_table, similar_embeddings
from tests.support import collect_sorted_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def recall(neighbours_df, vectors: np.ndarray, k: int) -> float:
    """Validate ranks and scores and return mean recall@k. IDs are row indices; every 20th is a query."""
    rows = collect_sorted_tuples(neighbours_df)
    recalls = []
    for query_id in range(0, len(vectors), 20):
        scores = vectors.astype(np.float64) @ vectors[query_id].astype(np.float64)
        scores[query_id] = -np.inf
        _, ranks, ids, actual_scores = zip(*(row for row in rows if row[0] == query_id))
        assert ranks == tuple(range(1, k + 1)) and sorted(
            actual_scores, reverse=True
        ) == list(actual_scores)
        assert actual_scores == pytest.approx(scores[list(ids)], rel=1e-12)
        recalls.append(len(set(ids) & set(np.argsort(-scores)[:k])) / k)
    return np.mean(recalls)


def test_recall_on_embeddings_table(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = read_table(spark, data_dir, "embeddings").orderBy("vec_id").collect()
    vectors = np.array([row.embedding for row in rows])
    assert recall(similar_embeddings(spark, data_dir), vectors, 20) >= 0.93


def test_recall_across_shards_with_varying_norms_and_duplicates(frame):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(3000, 16)) * rng.lognormal(size=(3000, 1))).astype(
        np.float32
    )
    vectors[::3] = vectors[0]
    df = frame(VECTOR_SCHEMA, enumerate(vectors.tolist()))
    settings = ForestSettings(shard_values=10_000)
    neighbours_df = find_nearest_neighbours(
        df.filter("vec_id % 20 = 0"), df, 10, settings
    )
    assert recall(neighbours_df, vectors, 10) >= 0.93


def test_clustered_vectors_need_few_candidates():
    rng = np.random.default_rng(4)
    vectors = np.repeat(rng.normal(size=(200, 32)), 40, axis=0)
    vectors += 0.2 * rng.normal(size=(8000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    assert Forest(np.arange(8000), vectors, 10, ForestSettings()).wanted <= 80


def test_varying_norms_do_not_force_exhaustive_search():
    rng = np.random.default_rng(5)
    ids = np.arange(8000)
    vectors = np.repeat(rng.normal(size=(50, 32)), 160, axis=0)
    vectors += 0.4 * rng.normal(size=vectors.shape)
    vectors *= rng.lognormal(0, 0.4, (8000, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    forest = Forest(ids, vectors, 10, ForestSettings())
    assert forest.wanted < len(ids) / 2

    actual = {
        (query_id, vec_id)
        for query_id, vec_id, _ in forest.search(ids[::20], vectors[::20])
    }
    scores = np.where(ids[::20, None] == ids, -np.inf, vectors[::20] @ vectors.T)
    nearest = np.argsort(-scores)[:, :10]
    expected = {
        (query_id, vec_id)
        for query_id, top_ids in zip(ids[::20], nearest)
        for vec_id in top_ids
    }
    assert len(actual & expected) >= 0.93 * len(expected)


def test_handles_invalid_vectors_ties_and_duplicate_rows(cluttered):
    valid_rows = [
        (1, [1.0, 0.0]),
        (5, [2.0, 1.0]),
        *[(3, [2.0, -1.0])] * 2,
        (4, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    df = cluttered(
        VECTOR_SCHEMA,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0]), (20, [1.0])],
    )
    neighbours_df = find_nearest_neighbours(
        df.filter("NOT vec_id BETWEEN 2 AND 9"), df, 20
    )
    assert collect_sorted_tuples(neighbours_df) == [
        (1, 1, 3, 2.0),
        (1, 2, 5, 2.0),
        (1, 3, 4, -1.0),
    ]
    assert find_nearest_neighbours(df, df.limit(0), 20).isEmpty()
    assert find_nearest_neighbours(df.limit(0), df, 20).isEmpty()
