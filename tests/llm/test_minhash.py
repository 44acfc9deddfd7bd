"""Test MinHash near-duplicate detection against a brute-force all-pairs comparison."""

import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from spokehouse.llm.minhash import MinHash, drop_near_duplicates, find_near_duplicates
from spokehouse.llm.queries import near_duplicate_documents, read_table
from tests.llm.support import replace_words, cluster_by_jaccard, prose
from tests.support import collect_sorted_tuples


def shingles(text: str | None) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def cluster_brute_force(rows) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    clusters = cluster_by_jaccard(shingle_sets, Fraction(3, 4))
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min_id, doc_id == min_id)
        for doc_id, min_id in clusters.items()
    )


@pytest.mark.parametrize("block_size", [128, 3])
def test_clusters_match_brute_force(documents, block_size):
    base_text = prose("base", 150)
    chain_words = prose("chain", 400).split(" ")
    numbers = [str(number) for number in range(12)]
    texts = [None, "", " \t\n", " \t\n", "Few words", "few\x0bWORDS ", "few words more"]
    texts += ["É a", "é a"]
    texts += [
        "a\xa0b",
        "a b",
        " ".join(numbers),
        " ".join(numbers[:10]),
        " ".join(numbers[3:]),
    ]
    texts += [base_text] * 30 + [
        replace_words(base_text, seed, 1 + seed % 6) for seed in range(120)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        long_text := prose("long", 80_000),
        replace_words(long_text, 1, 500),
        long_text[: len(long_text) // 2],
    ]
    rows = [(7919 * index % 1009 - 500, text) for index, text in enumerate(texts)]
    clusters_df = find_near_duplicates(documents(rows), MinHash(block_size=block_size))
    assert collect_sorted_tuples(clusters_df) == cluster_brute_force(rows)


def test_corpus_clusters_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = collect_sorted_tuples(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_tuples(
        near_duplicate_documents(spark, data_dir)
    ) == cluster_brute_force(rows)


def test_signatures_estimate_jaccard_similarity():
    minhash, errors = MinHash(), []
    for seed in range(60):
        pair = prose(seed, 300), replace_words(prose(seed, 300), seed, 9)
        signature_a, signature_b = map(
            minhash.signature, minhash.shingles(pa.array(pair))
        )
        shingles_a, shingles_b = map(shingles, pair)
        errors.append(
            np.mean(signature_a == signature_b)
            - len(shingles_a & shingles_b) / len(shingles_a | shingles_b)
        )
    assert abs(np.mean(errors)) < 0.012 and np.std(errors) < 0.04


def test_keeps_one_row_per_cluster_and_preserves_columns(documents):
    text, other_text = prose(1, 100), prose(2, 100)
    rows = [
        (3, text),
        (3, text),
        (None, text),
        (9, replace_words(text, 1, 1)),
        (9, other_text),
    ]
    docs_df = documents([*rows, (None, "alone"), (4, None), (5, None)])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [(None, "alone"), (3, text), (4, None), (5, None), (9, other_text)]
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == expected


def test_empty_input_returns_no_rows(documents):
    assert find_near_duplicates(documents([])).isEmpty()
