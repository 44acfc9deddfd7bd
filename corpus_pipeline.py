"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the directory of the
corpus tables. Every stage except the last preserves its input columns. Handling of nulls, empty
and long texts, ties and duplicate rows is documented on the operator each stage calls. All stages
accept an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm import queries
from spokehouse.llm.line_runs import remove_repeated_runs
from spokehouse.llm.minhash import drop_near_duplicates
from spokehouse.llm.mixing import apply_mix
from spokehouse.llm.quality import filter_by_grade
from spokehouse.llm.words import WORD_PATTERN
from spokehouse.session import CheckpointManager, checkpoint


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents the quality classifier predicts are clean; drop null and blank texts."""
    model = queries.quality_model(spark, sf_dir)
    return filter_by_grade(docs, model, queries.CLEAN, queries.MIN_CLEAN_PROBABILITY)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and recompute ``n_chars``.

    Documents left with no words are dropped.
    """
    deduped_df = remove_repeated_runs(docs, count_column=None)
    with_length_df = deduped_df.withColumn("n_chars", F.length("text").cast("long"))
    return with_length_df.filter(F.col("text").rlike(WORD_PATTERN))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, the lowest id, per near-duplicate cluster. Texts with no words are retained."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target weight."""
    return apply_mix(docs, queries.plan_cyclic_weight_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates, and pack them. Null text is treated as empty."""
    return queries.pack_training_sequences(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply :data:`STAGES` to ``documents``, writing each result to shared storage as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *preprocessing_stages, (_, final_stage) = STAGES
    with CheckpointManager() as checkpoints:
        for _, stage in preprocessing_stages:
            docs = checkpoints.keep(stage(spark, docs, sf_dir), replacing=docs)
        return checkpoint(final_stage(spark, docs, sf_dir))
