"""Tests for the ordinal model: parameter recovery, held-out accuracy and edge cases."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokehouse.llm.ordinal import SparseBlock, fit_cumulative_link
from spokehouse.llm.quality import grade_documents, filter_by_grade, train_grade_model
from spokehouse.llm.queries import (
    CLEAN,
    JUNK,
    MIN_CLEAN_PROBABILITY,
    TOXIC,
    label_grades,
    read_table,
)
from tests.llm.support import prose
from tests.support import collect_sorted_tuples

RATING_SCHEMA = "doc_id long, grade int"


def generate_text_with_spam(seed: int, grade: int, num_words: int = 100) -> str:
    """Generate synthetic text with less spam for higher grades."""
    return prose(seed, num_words) + " $$$ buy now" * ((50 - grade) * num_words // 200)


def test_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    weights = [1.5, -1.0]
    thresholds = [-2.0, 0.0, 0.7]
    ranks = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    row_idx, col_idx = np.indices(features.shape).reshape(2, -1)
    fitted = fit_cumulative_link(
        [SparseBlock(row_idx, col_idx, features.ravel(), ranks)], 2
    )
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.07)


def test_noise_features_get_zero_weight():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(500, 300))
    ranks = (features[:, 0] + rng.logistic(size=len(features)) > 0).astype(int)
    row_idx, col_idx = np.indices(features.shape).reshape(2, -1)
    weights, _ = fit_cumulative_link(
        [SparseBlock(row_idx, col_idx, features.ravel(), ranks)], 300
    )
    assert weights[0] > 0.5 and np.count_nonzero(weights) <= 3


def test_small_feature_group_has_lower_selection_threshold():
    features = np.random.default_rng(0).normal(size=(100, 5000))
    ranks = np.arange(100) % 2
    # Grades explain 8% of the last feature's variance; the best of 5,000 reaches about 17% by chance.
    features[:, -1] = np.tile([-1, -1, 1, 1], 25) + 0.6 * ranks
    row_idx, col_idx = np.indices(features.shape).reshape(2, -1)
    blocks = [SparseBlock(row_idx, col_idx, features.ravel(), ranks)]
    assert fit_cumulative_link(blocks, 5000)[0][-1] == 0
    assert fit_cumulative_link(blocks, 5000, [4995])[0][-1] > 0


def test_predicts_class_priors_for_identical_texts(documents, frame):
    docs_df = documents([(n, None) for n in range(8)])
    model = train_grade_model(
        docs_df, frame(RATING_SCHEMA, [(n, int(n < 6)) for n in range(8)])
    )
    assert grade_documents(docs_df, model, 1).first().tail_probability == pytest.approx(
        0.75, abs=0.01
    )


def test_generalizes_to_unseen_words_with_known_stem(documents, frame):
    def generate_text(doc_id: int) -> str:
        """Generate synthetic text; odd IDs include a unique variant of a made-up toxic word."""
        return prose(doc_id, 80) + f" {'grumbo' if doc_id % 2 else 'bomurg'}{doc_id}"

    docs_df = documents([(n, generate_text(n)) for n in range(300)])
    model = train_grade_model(
        docs_df, frame(RATING_SCHEMA, [(n, 1 - n % 2) for n in range(200)])
    )
    filtered_df = filter_by_grade(docs_df.filter("doc_id >= 200"), model, 1)
    assert sorted(collect_sorted_tuples(filtered_df, "doc_id")) == list(
        zip(range(200, 300, 2))
    )


@pytest.mark.parametrize(
    ("probability", "toxic"), [(0.5, 0.2), (MIN_CLEAN_PROBABILITY, 0.06)]
)
def test_predicts_held_out_labels(spark, data_root, probability, toxic):
    docs_df = read_table(spark, str(data_root / "sf0.1"), "documents")
    ratings_df = label_grades(read_table(spark, str(data_root / "sf0.1"), "labels"))
    model = train_grade_model(docs_df, ratings_df.filter("doc_id % 4 != 0"))
    held_out_df = docs_df.filter("doc_id % 4 = 0")
    graded_df = grade_documents(held_out_df, model, CLEAN, probability).join(
        ratings_df, "doc_id"
    )
    pass_rates = dict(
        graded_df.groupBy("grade").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert (
        pass_rates[CLEAN] > 0.99
        and pass_rates[TOXIC] < toxic
        and pass_rates[JUNK] < 0.01
    )


def test_handles_unevenly_spaced_grades_and_edge_case_rows(documents, frame):
    grades = {n: (10, 20, 40, 50)[n % 4] for n in range(200)}
    train_rows = [(n, generate_text_with_spam(n, grade)) for n, grade in grades.items()]
    ratings_df = frame(
        RATING_SCHEMA, [*grades.items(), (0, 10), (1, None), (None, 20), (999, 77)]
    )
    model = train_grade_model(
        documents([*train_rows, train_rows[0], (None, None)]), ratings_df, max_rows=150
    )
    assert model.grades == (10, 20, 40, 50) and sorted(model.thresholds) == list(
        model.thresholds
    )

    test_rows = [
        (grade, generate_text_with_spam(1000 + grade, grade)) for grade in model.grades
    ]
    docs_df = documents(
        [
            (None, generate_text_with_spam(5, 50, 100_000)),
            (1, None),
            (2, " "),
            *test_rows,
            test_rows[-1],
        ]
    )
    graded_df = grade_documents(docs_df, model, 40)
    for doc_id, predicted_grade in collect_sorted_tuples(
        graded_df.filter("doc_id >= 10"), "doc_id", "expected_grade"
    ):
        assert predicted_grade == pytest.approx(doc_id, abs=3)
    filtered_df = filter_by_grade(docs_df, model, 40)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_tuples(filtered_df, "doc_id") == collect_sorted_tuples(
        graded_df.filter("kept"), "doc_id"
    )
    assert collect_sorted_tuples(filtered_df, "doc_id") == list(zip([None, 40, 50, 50]))


@pytest.mark.parametrize(
    ("ratings", "expected"),
    [
        ([], (None, None, True)),
        ([(1, 1)], (1.0, 0.0, False)),
        ([(1, 2)], (2.0, 1.0, True)),
    ],
)
def test_handles_fewer_than_two_training_grades(documents, frame, ratings, expected):
    docs_df = documents([(1, "some words")])
    model = train_grade_model(docs_df, frame(RATING_SCHEMA, ratings))
    assert collect_sorted_tuples(
        grade_documents(docs_df, model, 2).drop("doc_id", "score")
    ) == [expected]
    assert grade_documents(documents([]), model, 2).isEmpty()
