"""Encode texts with a ``tokenizers`` vocabulary, caching the token ids of each distinct word."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from spokehouse.llm.batches import iter_utf8_chunks

# Token ids are serialized with this dtype when passed between tasks as binary values.
TOKEN_DTYPE = np.dtype("<u4")

_PORTION_BYTES = 5 << 20
_REMEMBERED_WORDS = 300_000
_WORD_BATCH_SIZE = 4096

_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+")
_PROBE_TEXT = (
    f"A probe,  it's\n 12 345 \t déjà vu . of the.\nNext\n\n {_LETTERS} end... "
)
_ASCII_LETTER = np.array([chr(code).isalpha() and code < 0x80 for code in range(256)])

# UTF-8 lead bytes of characters that cannot be whitespace. Non-ASCII whitespace starts with
# 0xC2 or with 0xE1 to 0xE3.
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = _VISIBLE[0xC3:0xE1] = _VISIBLE[0xE4:] = True


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode(texts: pa.Array, vocabulary: str, end_id: int) -> Iterator[np.ndarray]:
    """Yield each text's untruncated token ids, followed by ``end_id``. Nulls are treated as empty.

    No special tokens are added, and any that appear in the input are encoded as ordinary text.
    ``vocabulary`` must be a path that every executor can open.
    """
    encoder = _get_encoder(vocabulary)
    end_token = np.array([end_id], TOKEN_DTYPE)
    for chunk in iter_utf8_chunks(texts, _PORTION_BYTES):
        for ids in encoder.encode(chunk):
            yield np.concatenate([ids, end_token])
    pa.default_memory_pool().release_unused()


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids per word.

    Most tokenizers never merge across word boundaries, so a text can be encoded by concatenating
    the ids of its words. If this does not hold for a probe text, whole texts are encoded instead.
    """

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        self._merge = self._tokenizer.model.tokenize
        self._spelling = {
            ord(letter): self._respell(letter) for letter in _LETTERS + " "
        }
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))
        self._by_word = next(
            self._from_words([_PROBE_TEXT.encode()])
        ).tolist() == self._text_ids(_PROBE_TEXT)

    def encode(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        if self._by_word:
            return self._from_words(texts)
        return (
            np.array(self._text_ids(text.decode(errors="replace")), TOKEN_DTYPE)
            for text in texts
        )

    def _respell(self, text: str) -> str:
        """Return ``text`` after normalization and pre-tokenization."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer is not None else text
        if pre_tokenizer is None:
            return text
        return "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _word_ids(self, word_bytes: bytes) -> list[int]:
        """Return the token ids of one word.

        Normalization and pre-tokenization dominate the runtime but only map characters in an
        alphabetic word, so such words use a translation table instead.
        """
        word = word_bytes.decode(errors="replace")
        if _PLAIN_WORD.fullmatch(word):
            return [token.id for token in self._merge(word.translate(self._spelling))]
        return self._text_ids(word)

    def _from_words(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        words, text_offsets = _split_words(texts)
        ids = self._look_up(words)
        values = np.asarray(ids.values)
        bounds = np.asarray(ids.offsets)[text_offsets]
        return (values[start:end] for start, end in pairwise(bounds.tolist()))

    def _look_up(self, words: pa.Array) -> pa.LargeListArray:
        n_cached = len(self._words)
        id_batches = [self._ids]
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        for start in range(n_cached, len(encoded.dictionary), _WORD_BATCH_SIZE):
            new_words = encoded.dictionary[start : start + _WORD_BATCH_SIZE].to_numpy(
                zero_copy_only=False
            )
            id_batches.append(
                pa.array(list(map(self._word_ids, new_words)), self._ids.type)
            )
        ids = pa.concat_arrays(id_batches)
        if len(ids) <= _REMEMBERED_WORDS:
            self._words, self._ids = encoded.dictionary, ids
        else:
            counts = np.minimum(np.bincount(np.asarray(encoded.indices)), 3).astype(
                np.int8
            )
            retained_idx = np.sort(
                np.argsort(-counts, kind="stable")[:_REMEMBERED_WORDS]
            )
            self._words, self._ids = encoded.dictionary.take(retained_idx), ids.take(
                retained_idx
            )
        return ids.take(encoded.indices[n_cached:])


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: str) -> _CachingEncoder:
    return _CachingEncoder(vocabulary)


def _split_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts as one flat array, and each text's offset into it.

    Texts are split before a word's leading space, before a comma or period that follows a letter,
    and after a single newline between non-whitespace characters.
    """
    joined = b"".join(texts)
    data = np.frombuffer(joined, np.uint8)
    text_bounds = np.cumsum([0, *map(len, texts)])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_bounds] = True

    candidates = np.flatnonzero(data[1:-1] <= ord(".")) + 1
    previous = data[candidates - 1]
    current = data[candidates]
    precedes_word = _VISIBLE[data[candidates + 1]] & ~is_boundary[candidates + 1]
    is_boundary[candidates[(current == ord(" ")) & precedes_word]] = True
    is_boundary[
        candidates[
            ((current == ord(",")) | (current == ord("."))) & _ASCII_LETTER[previous]
        ]
    ] = True
    is_boundary[
        candidates[(current == ord("\n")) & _VISIBLE[previous] & precedes_word] + 1
    ] = True

    word_bounds = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_bounds), pa.py_buffer(joined)]
    words = pa.Array.from_buffers(pa.large_binary(), len(word_bounds) - 1, buffers)
    return words, np.searchsorted(word_bounds, text_bounds)
