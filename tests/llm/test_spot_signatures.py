"""Tests comparing spot signature extraction and matching with a pure-Python reference."""

import re
import string
from fractions import Fraction

import pyarrow as pa
import pytest

from spokehouse.llm.spot_signatures import (
    COMMON_WORDS,
    SpotSigs,
    compare_texts,
    compute_spot_signatures,
    cluster_fingerprints,
)
from tests.llm.support import replace_words, cluster_by_jaccard, prose
from tests.support import sort_rows, collect_sorted_tuples


def signatures(text: str | None, length: int = 2, distance: int = 1) -> set:
    words = re.findall(rf"[^\s{re.escape(string.punctuation)}]+", (text or "").lower())
    anchors = [
        index for index, word in enumerate(words) if word in COMMON_WORDS
    ] or range(len(words))

    def build_chain(index: int) -> tuple:
        content_words = [
            word for word in words[index + 1 : index + 60] if word not in COMMON_WORDS
        ]
        return words[index], *content_words[distance - 1 :: distance][:length]

    return set(map(build_chain, [0, *anchors])) if words else set()


@pytest.mark.parametrize(("length", "distance"), [(2, 1), (3, 2)])
def test_signature_overlap_matches_reference(length, distance):
    texts = [
        prose(1, 300),
        replace_words(prose(1, 300), 1, 20),
        "no anchor here",
        "ends with the",
        None,
    ]
    settings = SpotSigs(COMMON_WORDS, length, distance)
    actual = [set(hashes) for hashes in settings.signature_sets(pa.array(texts))]
    expected = [signatures(text, length, distance) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_similarity_ignores_boilerplate_and_reflects_content_changes(frame):
    article = "The cat sat down. A dog ran past the red gate."
    pairs = [
        (1, article, article.upper() + " Home | Sports | Weather | Contact"),
        (2, article, "The cat sat down. A dog ran past the blue door."),
        (3, article, "The cat sat down."),
        (4, None, ""),
        (5, None, article),
    ]
    pairs_df = frame("id int, first string, second string", pairs)
    similarity_df = compare_texts(
        pairs_df, "first", {"second": "second"}, threshold=0.5
    )
    assert collect_sorted_tuples(
        similarity_df, "id", "second.likeness", "second.matches"
    ) == [
        (1, 1.0, True),
        (2, 0.5, True),
        (3, 1 / 3, False),
        (4, 1.0, True),
        (5, 0.0, False),
    ]


@pytest.mark.parametrize("threshold", [0.75, 0.4])
def test_clustering_matches_brute_force(documents, threshold):
    base = prose("base", 240)
    texts = [None, "", "...", "word", "Word!", base, base, prose("long", 40_000)]
    texts += [replace_words(base, seed, seed) for seed in range(1, 90)]
    texts += [
        prose("growing", num_words)
        for num_words in (8, 12, 20, 40, 50, 70, 100, 250, 300, 900)
    ]
    rows = list(enumerate(texts))
    fingerprints_df = compute_spot_signatures(documents([*rows, rows[3], (None, base)]))

    signature_sets = {doc_id: signatures(text) for doc_id, text in rows}
    clusters = cluster_by_jaccard(signature_sets, Fraction(str(threshold)))
    expected = [
        (doc_id, len(signature_sets[doc_id]), cluster_id)
        for doc_id, cluster_id in clusters.items()
    ]
    expected += [expected[3], (None, *expected[5][1:])]
    assert collect_sorted_tuples(
        cluster_fingerprints(fingerprints_df, threshold)
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(documents):
    assert cluster_fingerprints(compute_spot_signatures(documents([]))).isEmpty()
