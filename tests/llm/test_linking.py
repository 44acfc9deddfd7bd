"""Test the comparison cost of clustering a large group of near-duplicates."""

from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from spokehouse.llm.documents import document_key
from spokehouse.llm.linking import SimilarityStrategy, cluster_by_similarity
from tests.support import collect_sorted_tuples


def test_cluster_split_across_two_buckets_merges_at_linear_cost(spark):
    num_docs = 1200
    num_compared = spark.sparkContext.accumulator(0)
    features_df = spark.range(num_docs).select(
        document_key(F.col("id"), F.col("id")).alias("document"),
        F.expr("array_append(sequence(-20L, -1L), id) AS content"),
        F.expr("id AS digest"),
        F.expr("21L AS size"),
        F.lit(b"").alias("sketch"),
    )

    def assign_buckets(nodes_df):
        """Put the minimum node and half the others in bucket 0, and all but the minimum in bucket 1."""
        is_min_node = F.col("node") == nodes_df.agg(F.min("node")).first()[0]
        first_bucket_df = nodes_df.filter(
            is_min_node | (F.col("node") % 2 == 0)
        ).selectExpr("node", "0L AS bucket")
        return first_bucket_df.union(
            nodes_df.filter(~is_min_node).selectExpr("node", "1L")
        )

    def to_sets(contents):
        num_compared.add(len(contents))
        return map(np.array, contents.to_pylist())

    strategy = SimilarityStrategy(
        assign_buckets, to_sets, Fraction(3, 4), block_size=16
    )
    clusters_df = cluster_by_similarity(
        features_df, features_df.select("document", "content"), strategy
    )
    assert collect_sorted_tuples(clusters_df, "component_id") == [(0,)] * num_docs
    assert num_docs <= num_compared.value < 3 * num_docs
