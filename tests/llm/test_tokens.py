"""Tests for per-word tokenization, the block codec and token files, using a reference tokenizer."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from spokehouse.llm.token_blocks import BLOCK_SIZE, decode_blocks, encode_blocks
from spokehouse.llm.token_files import TokenFile, read_token_files, write_token_files
from spokehouse.llm.tokens import TOKEN_DTYPE, encode, vocabulary_path
from tests.llm.support import prose, encode_text

# Fragments that exercise split boundaries: assorted whitespace, punctuation, accents and contractions.
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,!'1aZéÉßÿ×İΣ中🚲\x00\x1c\x85\xa0́ 　",
    "'s",
    " the",
    "<|endoftext|>",
]


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    texts=st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
        | st.text()
    )
)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, texts):
    encoded = encode(pa.array(texts, pa.string()), vocabulary, 7)
    assert [ids.tolist() for ids in encoded] == [
        [*encode_text(vocabulary, t), 7] for t in texts
    ]


def test_word_cache_eviction_preserves_token_ids(vocabulary, monkeypatch):
    monkeypatch.setattr("spokehouse.llm.tokens._REMEMBERED_WORDS", 50)
    monkeypatch.setattr("spokehouse.llm.tokens._PORTION_BYTES", 1000)
    texts = [prose(seed, 200) for seed in range(8)]
    encoded = encode(pa.array(texts), vocabulary, 0)
    assert [ids[:-1].tolist() for ids in encoded] == [
        encode_text(vocabulary, t) for t in texts
    ]


def test_tokenizer_with_cross_word_merges_uses_full_text_encoding(tmp_path):
    path = str(tmp_path / "across.json")
    Tokenizer(models.BPE({"f": 0, " ": 1, "f ": 2}, [("f", " ")])).save(path)
    assert next(encode(pa.array(["f f"]), path, 9)).tolist() == [2, 0, 9]


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    count=st.integers(0, 600),
    base=st.sampled_from([0, 1, 50_000, 2**32 - 1]),
    width=st.integers(0, 32),
    outliers=st.lists(st.integers(0, 2**32 - 1), max_size=40),
)
def test_blocks_round_trip(count, base, width, outliers):
    rng = np.random.default_rng(count)
    inliers = np.minimum(base + rng.integers(0, 2**width, count), 2**32 - 1)
    values = rng.permutation(np.append(inliers, outliers)).astype(TOKEN_DTYPE)
    data, sizes = encode_blocks(values)
    assert len(data) == sizes.sum()
    assert np.array_equal(
        decode_blocks(data, np.cumsum(sizes) - sizes)[: len(values)], values
    )


def test_outlier_is_stored_as_exception_without_increasing_bit_width():
    values = (1000 + np.arange(BLOCK_SIZE) % 8).astype(TOKEN_DTYPE)
    values[5] = 1000 + (0xABCD << 3)
    data, _ = encode_blocks(values)
    assert data[:7] == (1000).to_bytes(4, "little") + bytes([3, 1, 2])
    assert data[7 + 3 * BLOCK_SIZE // 8 :] == bytes([5, 0xCD, 0xAB])


def test_token_files_store_all_rows_in_id_order(
    spark, documents, setting, vocabulary, tmp_path
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [(None, "no id"), (-(2**62), None), (-1, ""), (0, prose("long", 60_000))]
    rows += [(5, "twice"), (5, "twice"), *((n, prose(n, n)) for n in range(6, 90))]
    output_dir = str(tmp_path / "token files [1] 100%")
    tokens_written = write_token_files(
        documents(rows[::-1]), output_dir, vocabulary, end_id=2
    )

    expected, offset = [], 0
    for doc_id, text in rows:
        ids = np.array([*encode_text(vocabulary, text), 2], TOKEN_DTYPE)
        expected.append((doc_id, offset, len(ids), ids.tobytes()))
        offset += len(ids)
    assert (
        list(map(tuple, read_token_files(spark, output_dir).orderBy("start").collect()))
        == expected
    )
    assert tokens_written == offset
    assert len(list(tmp_path.glob("*/*.pfor"))) > 4


def test_reads_token_ranges_and_rejects_truncated_file(documents, tmp_path):
    vocabulary = vocabulary_path("byte_bpe_50k.json")
    text = prose(1, 500)
    write_token_files(documents([(1, text)]), str(tmp_path), vocabulary, end_id=2)
    content = next(tmp_path.glob("*.pfor")).read_bytes()
    token_file = TokenFile(pa.BufferReader(content))
    for start, end in [(0, 1), (127, 129), (128, 256), (700, 1000)]:
        assert (
            token_file.tokens(start, end).tolist()
            == encode_text(vocabulary, text)[start:end]
        )
    with pytest.raises(ValueError, match="not a complete token file"):
        TokenFile(pa.BufferReader(content[:-1]))


def test_write_accepts_empty_input_and_rejects_non_empty_directory(
    spark, documents, tmp_path
):
    vocabulary = vocabulary_path("word_bpe_49k.json")
    assert write_token_files(documents([]), str(tmp_path / "new"), vocabulary, 2) == 0
    assert read_token_files(spark, str(tmp_path / "new")).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(documents([]), str(tmp_path), vocabulary, 2)
