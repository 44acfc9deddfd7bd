"""Test best-two-fit bin packing against brute force, and packed documents against the tokenizer."""

from collections import Counter
from itertools import accumulate, combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from spokehouse.llm.packing import best_two_fit, join_sequences, pack_documents
from spokehouse.llm.queries import packed_documents
from spokehouse.llm.tokens import TOKEN_DTYPE, vocabulary_path
from tests.llm.support import prose, encode_text
from tests.support import collect_sorted_tuples


def test_pair_swap_uses_fewer_bins_than_greedy_packing():
    lengths = [5, 4, 3, 3, 3, 2]
    bins = [[lengths[item] for item in items] for items in best_two_fit(lengths, 10)]
    assert bins == [[5, 3, 2], [4, 3, 3]]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(lengths=st.lists(st.integers(1, 40), max_size=30))
def test_bin_fill_matches_brute_force_pair_search(lengths):
    unpacked = Counter(lengths)
    bins = list(best_two_fit(lengths, 40))
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    for items in bins:
        greedy_bin, remaining = [], []
        for length in sorted(unpacked.elements(), reverse=True):
            (greedy_bin if sum(greedy_bin) + length <= 40 else remaining).append(length)
        swap_fills = [
            sum(greedy_bin[:-1]) + a + b
            for a, b in combinations(remaining, 2)
            if len(greedy_bin) > 1
        ]
        best_fill = max(fill for fill in [sum(greedy_bin), *swap_fills] if fill <= 40)
        assert sum(lengths[item] for item in items) == best_fill
        unpacked -= Counter(lengths[item] for item in items)


def test_chunks_reconstruct_documents_and_fill_sequences_contiguously(documents):
    vocabulary = vocabulary_path("byte_bpe_50k.json")
    rows = [(None, "no id"), (1, None), (2, ""), (3, prose(3, 5000))]
    rows += [(4, " a" * 63), (5, " a" * 64)]
    rows += [(6, "thrice")] * 3 + [(n, prose(n, n % 17)) for n in range(7, 150)]
    packed_df = pack_documents(documents(rows), vocabulary, 0, 64, pool_bytes=20_000)

    expected = []
    for doc_id, text in rows:
        token_ids = np.array([*encode_text(vocabulary, text), 0], TOKEN_DTYPE)
        starts = [0, *range(len(token_ids) % 64 or 64, len(token_ids), 64)]
        for chunk_index, (start, chunk_tokens) in enumerate(
            zip(starts, np.split(token_ids, starts[1:]))
        ):
            expected.append(
                (doc_id, chunk_index, start, len(chunk_tokens), chunk_tokens.tobytes())
            )
    chunks = packed_df.orderBy("sequence_id", "offset").collect()
    assert Counter(chunk[:5] for chunk in chunks) == Counter(expected)

    for sequence in join_sequences(packed_df).collect():
        sequence_chunks = [
            chunk for chunk in chunks if chunk.sequence_id == sequence.sequence_id
        ]
        *offsets, total_length = accumulate(sequence.lengths, initial=0)
        assert [
            chunk.offset for chunk in sequence_chunks
        ] == offsets and total_length <= 64
        assert sequence.ids == b"".join(chunk.ids for chunk in sequence_chunks)


def test_packing_ignores_partitioning_and_spreads_duplicates_across_pools(documents):
    def pack(df):
        return pack_documents(
            df, vocabulary_path("byte_bpe_50k.json"), 0, 32, pool_bytes=9000
        )

    docs_df = documents([(n, prose(n, n % 9)) for n in range(100)])
    assert collect_sorted_tuples(pack(docs_df.coalesce(1))) == collect_sorted_tuples(
        pack(docs_df.repartition(3))
    )
    packed_duplicates_df = pack(documents([(1, "again")] * 200).coalesce(1))
    assert (
        packed_duplicates_df.selectExpr("shiftright(sequence_id, 32)")
        .distinct()
        .count()
        > 3
    )
    assert pack(documents([])).isEmpty()


def test_corpus_sequence_count_is_near_lower_bound(spark, data_root):
    packed_df = packed_documents(spark, str(data_root / "sf0.01"))
    num_sequences, lower_bound = packed_df.selectExpr(
        "count(DISTINCT sequence_id)", "sum(length) / 2048"
    ).first()
    assert num_sequences <= 1.005 * lower_bound + 1
