"""Synthetic text generators and reference implementations shared by the operator tests."""

from __future__ import annotations

import random
from collections.abc import Mapping
from fractions import Fraction
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer

_SYLLABLES = "ka lo mi ren tu vas el dor pi sun wé zü".split()
_STOP_WORDS = "the of and a is to".split()


def prose(seed, num_words: int) -> str:
    """Generate text of random pseudo-words mixed with about 25% English stop words."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(num_words)
    )


def replace_words(text: str, seed, num_replacements: int) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced by new ones."""
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def cluster_by_jaccard(sets: Mapping[int, set], threshold: Fraction) -> dict[int, int]:
    """Map each ID to the minimum ID in its connected component, using all-pairs Jaccard similarity."""
    labels = {key: key for key in sets}
    for left_id, right_id in combinations(filter(sets.get, sets), 2):
        intersection_size = len(sets[left_id] & sets[right_id])
        if intersection_size >= threshold * (
            len(sets[left_id]) + len(sets[right_id]) - intersection_size
        ):
            min_label, max_label = sorted((labels[left_id], labels[right_id]))
            if min_label != max_label:
                labels = {
                    key: min_label if label == max_label else label
                    for key, label in labels.items()
                }
    return labels


def encode_text(vocabulary: str, text: str | None) -> list[int]:
    """Tokenize the whole text in a single call and return its token IDs."""
    return _tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids


@cache
def _tokenizer(vocabulary: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    return tokenizer
