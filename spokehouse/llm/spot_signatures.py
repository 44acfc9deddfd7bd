"""Fingerprint documents by spot signatures (Theobald, Siddharth and Paepcke, "SpotSigs", 2008).

Stop words such as articles are frequent in prose but rare in menus, lists and adverts. A spot
signature is one of these anchor words plus the chain of content words that follows it, so a
document's signature set captures its prose and ignores the surrounding boilerplate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.llm.batches import map_values
from spokehouse.llm.documents import document_key, select_id_and_text
from spokehouse.llm.linking import (
    SimilarityStrategy,
    threshold_to_fraction,
    cluster_by_similarity,
)
from spokehouse.llm.words import (
    SPLIT_ON_PUNCTUATION,
    combine_hashes,
    hash_words,
    sorted_unique,
)
from spokehouse.operators.joins import lookup_join
from spokehouse.session import materialized

# Articles, auxiliary verbs and other common stop words in English, German, French and Spanish.
COMMON_WORDS = tuple("""
    a an the this that it is are was were be been have has had do does did can will would
    and or of to in on at by for from with as
    der die das den dem des ein eine einer einen ist sind war hat haben wird werden
    und oder von zu im mit auf für sich nicht als
    le la les un une du de au aux est sont ont et ou en dans sur pour par avec que qui pas
    el los las una lo del al es son fue ha han y o por para con se
    """.split())


@dataclass(frozen=True)
class SpotSigs:
    """SpotSigs settings. A chain has ``chain_length`` content words spaced ``distance`` apart."""

    anchors: Sequence[str] = COMMON_WORDS
    chain_length: int = 2
    distance: int = 1

    def fingerprint(self, text: Column) -> Column:
        """Return the full text's signatures as a sorted array of distinct 31-bit hashes.

        ASCII case and punctuation are ignored. The first word also starts a chain, and in a text
        with no anchors every word does. The array is empty only for null text or text with no words.
        """

        def fingerprint_batch(texts: pa.Array) -> pa.Array:
            return pa.array(list(self.signature_sets(texts)), pa.list_(pa.int32()))

        return map_values(text, fingerprint_batch, "array<int>")

    def signature_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the signatures of each text in a batch. See :meth:`fingerprint`."""
        ((_, anchors),) = hash_words(
            pa.array([" ".join(self.anchors)]), SPLIT_ON_PUNCTUATION
        )
        anchors = np.append(np.sort(anchors), np.uint64(np.iinfo(np.uint64).max))
        offsets = range(
            self.distance - 1, self.distance * self.chain_length, self.distance
        )
        padding = np.zeros(offsets.stop, np.uint64)
        for _, words in hash_words(texts, SPLIT_ON_PUNCTUATION):
            is_content = anchors[np.searchsorted(anchors, words)] != words
            is_start = ~is_content | is_content.all()
            is_start[:1] = True
            content = np.concatenate([words[is_content], padding])
            next_idx = np.cumsum(is_content)[is_start]
            chains = combine_hashes(
                [words[is_start], *(content[next_idx + i] for i in offsets)]
            )
            yield sorted_unique((chains >> np.uint64(33)).astype(np.int32))


def compute_spot_signatures(
    docs: DataFrame,
    settings: SpotSigs = SpotSigs(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and ``signatures`` per row, regardless of id. Other columns are ignored."""
    texts = select_id_and_text(docs, id_column, text_column)
    return texts.select(
        "doc_id", settings.fingerprint(F.col("text")).alias("signatures")
    )


def format_fingerprint(signatures: Column) -> Column:
    """Format a fingerprint as space-separated hexadecimal signatures."""
    return F.array_join(
        F.transform(signatures, lambda signature: F.hex(signature)), " "
    )


def likeness(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 1 if both are empty."""
    overlap = F.size(F.array_intersect(left, right))
    return F.coalesce(
        F.try_divide(overlap, F.size(left) + F.size(right) - overlap), F.lit(1.0)
    )


def length_partition(size: Column, threshold: float) -> Column:
    """Return a partition id that differs by at most 1 between sets that can reach ``threshold``."""
    ratio = 1.001 / threshold
    return F.floor(F.log(F.greatest(size, F.lit(1))) / math.log(ratio))


def are_similar(left: Column, right: Column, threshold: float = 0.75) -> Column:
    """Return whether similarity reaches ``threshold``, skipping distant length partitions."""
    gap = length_partition(F.size(left), threshold) - length_partition(
        F.size(right), threshold
    )
    return F.when(F.abs(gap) > 1, False).otherwise(likeness(left, right) >= threshold)


def compare_texts(
    df: DataFrame,
    text_column: str,
    other_columns: Mapping[str, str],
    threshold: float = 0.75,
    settings: SpotSigs = SpotSigs(),
) -> DataFrame:
    """Compare each row's text with other text columns in the same row, such as its revisions.

    Adds ``signatures``. ``other_columns`` maps output names to text columns; each entry adds a
    struct with that text's ``signatures``, ``likeness`` (Jaccard similarity) and ``matches`` flag.
    Existing columns with those names are replaced, and null text is treated as empty.
    """
    columns = {"signatures": text_column, **other_columns}
    hashed_df = df.withColumns(
        {name: settings.fingerprint(df[columns[name]]) for name in columns}
    )

    def build_comparison(other: Column) -> Column:
        return F.struct(
            other.alias("signatures"),
            likeness(hashed_df["signatures"], other).alias("likeness"),
            are_similar(hashed_df["signatures"], other, threshold).alias("matches"),
        )

    return hashed_df.withColumns(
        {name: build_comparison(hashed_df[name]) for name in other_columns}
    )


def cluster_fingerprints(fingerprints: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Cluster :func:`compute_spot_signatures` rows by Jaccard similarity of at least ``threshold``.

    Returns ``doc_id``, ``n_signatures`` and ``component_id``, the smallest id in the connected
    component. The result is exact. Documents are compared only within the same or adjacent length
    partitions, and prefix filtering indexes just enough of their rarest signatures that any
    matching pair must share one.

    Empty fingerprints match nothing. Duplicate rows are preserved, a null id is never the minimum,
    and empty input returns no rows.
    """
    ratio = threshold_to_fraction(threshold)
    signatures = F.col("signatures")
    key = document_key(F.col("doc_id"), signatures).alias("document")
    with materialized(
        fingerprints.select(key, signatures.alias("content"))
    ) as contents:
        with_metadata = contents.withColumns(
            {
                "digest": F.unhex(F.md5(F.col("content").cast("string"))),
                "size": F.size("content").cast("long"),
                "sketch": F.lit(b""),
            }
        )
        strategy = SimilarityStrategy(
            partial(_build_inverted_index, threshold=ratio), _as_arrays, ratio
        )
        clusters = cluster_by_similarity(with_metadata, contents, strategy)
    return clusters.select(
        "doc_id", F.col("size").alias("n_signatures"), "component_id"
    )


def _build_inverted_index(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Build a prefix-filtered inverted index with one bucket per length partition and signature."""
    postings = nodes.select("node", "size", F.explode("content").alias("signature"))
    counted = lookup_join(
        postings, postings.groupBy("signature").count(), ["signature"], "inner"
    )
    rank = (
        F.row_number().over(Window.partitionBy("node").orderBy("count", "signature"))
        - 1
    )
    size = F.col("size")
    in_prefix = (size - rank) * threshold.denominator >= size * threshold.numerator
    partition = length_partition(size, float(threshold))
    buckets = F.array(
        F.xxhash64("signature", partition), F.xxhash64("signature", partition + 1)
    )
    pruned = counted.withColumn("needed", in_prefix).filter("needed")
    return pruned.select("node", F.explode(buckets).alias("bucket"))


def _as_arrays(fingerprints: pa.Array) -> Iterator[np.ndarray]:
    return (np.asarray(fingerprint.values) for fingerprint in fingerprints)
