"""Grade and filter documents with an ordinal regression on hashed text features.

Features are the square roots of the relative frequencies of hashed words, word stems, bytes and
consecutively repeated words, so none of them grows with text length. Stems let the model
generalize to inflections and compounds that are absent from the training data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.batches import Batches, Rows, map_batches, map_values
from spokehouse.llm.documents import select_id_and_text
from spokehouse.llm.ordinal import SparseBlock, fit_cumulative_link
from spokehouse.llm.words import (
    SPLIT_ON_PUNCTUATION,
    WORD_PATTERN,
    hash_words_and_stems,
)

_STEM_BYTES = (5, 7)
_WORD_BITS = 20
_FIRST_BYTE_OFFSET = 1 << _WORD_BITS
_REPETITION_INDEX = _FIRST_BYTE_OFFSET + 256
_NUM_FEATURES = _REPETITION_INDEX + 1
_EXAMPLES_PER_BLOCK = 1000


@dataclass(frozen=True, eq=False)
class GradeModel:
    """Ordinal model: shared ``weights``, ascending ``grades`` and ``thresholds`` between them."""

    weights: np.ndarray
    grades: tuple[int, ...]
    thresholds: tuple[float, ...]

    def score(self, text: Column) -> Column:
        """Return the weighted sum of the full text's features, or 0 for null or empty text."""
        weights = self.weights.astype(np.float32)

        def score_batch(texts: pa.Array) -> pa.Array:
            scores = [
                weights[indices] @ values
                for indices, values in _extract_features(texts)
            ]
            return pa.array(scores, pa.float64())

        return map_values(text, score_batch, "double")

    def tail_probability(self, score: Column, grade: int) -> Column:
        """Return the probability of ``grade`` or higher, or null if trained on no ratings."""
        n_lower = sum(g < grade for g in self.grades)
        if 0 < n_lower < len(self.grades):
            return 1 / (1 + F.exp(self.thresholds[n_lower - 1] - score))
        return F.lit(float(n_lower == 0) if self.grades else None).cast("double")

    def expected_grade(self, score: Column) -> Column:
        """Return the probability-weighted mean grade, or null if trained on no ratings."""
        expected = F.lit(min(self.grades, default=None)).cast("double")
        for prev_grade, grade in pairwise(self.grades):
            expected += (grade - prev_grade) * self.tail_probability(score, grade)
        return expected

    def accepts(
        self, text: Column, score: Column, grade: int, probability: float
    ) -> Column:
        """Return whether a text has words and reaches ``grade`` with at least ``probability``.

        The probability check is skipped if the model was trained on no ratings.
        """
        is_likely = F.coalesce(
            self.tail_probability(score, grade) >= probability, F.lit(True)
        )
        return F.coalesce(text.rlike(WORD_PATTERN), F.lit(False)) & is_likely


def train_grade_model(
    docs: DataFrame,
    ratings: DataFrame,
    *,
    max_rows: int = 10_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> GradeModel:
    """Train a model on ``ratings``: rows of ``doc_id`` and an integer ``grade`` (higher is better).

    Training uses a deterministic pseudo-random sample of at most ``max_rows`` rated documents. Only
    their ids are broadcast, and only their features are collected. Ratings with nulls or no
    matching document are dropped and the rest are deduplicated. If several texts share an id, the
    lexicographically greatest is used.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    valid_ratings = ratings.selectExpr(
        "bigint(doc_id) AS doc_id", "int(grade) AS grade"
    ).dropna()
    matched_ratings = valid_ratings.distinct().join(texts, "doc_id", "left_semi")
    sampled_ratings = matched_ratings.orderBy(F.xxhash64("doc_id"), "grade").limit(
        max_rows
    )
    sample = texts.join(F.broadcast(sampled_ratings), "doc_id").groupBy(
        "doc_id", "grade"
    )
    schema = "doc_id long, grade int, slots array<int>, values array<float>"
    return _fit(
        map_batches(
            sample.agg(F.max("text").alias("text")), _build_examples, schema
        ).toArrow()
    )


def grade_documents(
    docs: DataFrame,
    model: GradeModel,
    min_grade: int,
    min_probability: float = 0.5,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``expected_grade``, ``tail_probability`` and ``kept`` per row.

    A document is kept if it reaches ``min_grade`` with at least ``min_probability``. Null or blank
    text is never kept; a model trained on no ratings keeps everything else. Each row is graded
    independently on its full text, regardless of its id. Other columns are ignored, and empty input
    returns no rows.
    """
    text, score = F.col("text"), F.col("score")
    scored = select_id_and_text(docs, id_column, text_column).withColumn(
        "score", model.score(text)
    )
    return scored.select(
        "doc_id",
        "score",
        model.expected_grade(score).alias("expected_grade"),
        model.tail_probability(score, min_grade).alias("tail_probability"),
        model.accepts(text, score, min_grade, min_probability).alias("kept"),
    )


def filter_by_grade(
    docs: DataFrame,
    model: GradeModel,
    min_grade: int,
    min_probability: float = 0.5,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Filter to the rows :func:`grade_documents` keeps, with all columns and without a shuffle."""
    text = docs[text_column]
    return docs.filter(
        model.accepts(text, model.score(text), min_grade, min_probability)
    )


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's sparse feature vector as ``(indices, values)``."""
    for text, words, stems in hash_words_and_stems(
        texts, SPLIT_ON_PUNCTUATION, _STEM_BYTES
    ):
        hashed = (np.concatenate([words, *stems]) >> np.uint64(64 - _WORD_BITS)).astype(
            np.int32
        )
        word_indices, word_counts = np.unique(hashed, return_counts=True)
        byte_counts = np.bincount(np.frombuffer(text, np.uint8))
        unique_bytes = np.flatnonzero(byte_counts)
        repeat_rate = np.count_nonzero(words[1:] == words[:-1]) / max(len(words), 1)
        freqs = [
            word_counts / len(words),
            byte_counts[unique_bytes] / len(text),
            [repeat_rate],
        ]
        indices = np.concatenate(
            [word_indices, _FIRST_BYTE_OFFSET + unique_bytes, [_REPETITION_INDEX]]
        )
        yield indices, np.sqrt(np.concatenate(freqs))


def _build_examples(batches: Batches) -> Rows:
    for batch in batches:
        ratings = zip(batch["doc_id"].to_pylist(), batch["grade"].to_pylist())
        for rating, (indices, values) in zip(ratings, _extract_features(batch["text"])):
            yield *rating, indices.astype(np.int32), values.astype(np.float32)


def _fit(examples: pa.Table) -> GradeModel:
    """Fit the model on examples sorted by id, so rounding does not depend on partitioning."""
    order = pc.sort_indices(examples, [("doc_id", "ascending"), ("grade", "ascending")])
    grades, ranks = np.unique(np.asarray(examples["grade"]), return_inverse=True)

    def build_block(rows: tuple[int, ...]) -> SparseBlock:
        indices, values = (
            [np.asarray(examples[name][row].values) for row in rows]
            for name in ("slots", "values")
        )
        row = np.repeat(np.arange(len(rows), dtype=np.int16), list(map(len, indices)))
        return SparseBlock(
            row, np.concatenate(indices), np.concatenate(values), ranks[list(rows)]
        )

    blocks = list(map(build_block, batched(order.to_pylist(), _EXAMPLES_PER_BLOCK)))
    weights, thresholds = fit_cumulative_link(
        blocks, _NUM_FEATURES, [_FIRST_BYTE_OFFSET]
    )
    return GradeModel(weights, tuple(grades.tolist()), tuple(thresholds.tolist()))
