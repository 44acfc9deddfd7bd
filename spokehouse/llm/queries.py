"""Predefined corpus jobs, each taking a Spark session and a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, source, n_chars), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokehouse.llm import mixing, quality, warc
from spokehouse.llm.extraction import extract_main_text
from spokehouse.llm.line_runs import remove_repeated_runs
from spokehouse.llm.minhash import find_near_duplicates
from spokehouse.llm.packing import pack_documents
from spokehouse.llm.prefix_forest import find_nearest_neighbours
from spokehouse.llm.spot_signatures import compute_spot_signatures, cluster_fingerprints
from spokehouse.llm.token_files import read_token_files, write_token_files
from spokehouse.llm.tokens import vocabulary_path
from spokehouse.session import new_scratch_path
from spokehouse.sources.folders import escape_glob

# Grades derived from the two flags in ``labels``, from worst to best.
JUNK, TOXIC, CLEAN = range(3)

# Assumes training on a toxic document costs four times as much as dropping a clean one.
MIN_CLEAN_PROBABILITY = 0.8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def label_grades(labels: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``grade``, which is null if a flag needed to derive it is missing."""
    is_good = F.col("quality") == 1
    is_toxic = F.col("toxic") == 1
    grade = (
        F.when(~is_good, JUNK)
        .when(is_good & is_toxic, TOXIC)
        .when(is_good & ~is_toxic, CLEAN)
    )
    return labels.select("doc_id", grade.alias("grade"))


def quality_model(spark: SparkSession, data_dir: str) -> quality.GradeModel:
    """Train a grade model on the labelled documents."""
    ratings = label_grades(read_table(spark, data_dir, "labels"))
    return quality.train_grade_model(read_table(spark, data_dir, "documents"), ratings)


def plan_cyclic_weight_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix the size of ``docs``, cycling weights 1, 2, 3 over the sources in name order."""
    position = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weights = docs.select("source").distinct().withColumn("weight", position % 3 + 1)
    return mixing.plan_mix(
        mixing.measure_documents(docs), weights, share=1.0, max_epochs=3
    )


def pack_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs`` into sequences of 2,048 byte-level BPE tokens, with end-of-document id 0."""
    return pack_documents(
        docs, vocabulary_path("byte_bpe_50k.json", tokenizer_dir), 0, 2048
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files with deduplicated payloads and return the capture index."""
    output_dir = new_scratch_path(spark)
    warc.write_warc(read_table(spark, data_dir, "pages"), output_dir, datetime.now(UTC))
    return warc.build_capture_index(
        warc.read_warc(spark, output_dir, split_bytes=4 << 20)
    )


def fingerprint_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by spot signature similarity."""
    return cluster_fingerprints(
        compute_spot_signatures(read_table(spark, data_dir, "documents"))
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the one to keep."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and its probability of being clean."""
    docs = read_table(spark, data_dir, "documents")
    model = quality_model(spark, data_dir)
    return quality.grade_documents(docs, model, CLEAN, MIN_CLEAN_PROBABILITY)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words :func:`plan_cyclic_weight_mix` samples from each document."""
    return plan_cyclic_weight_mix(read_table(spark, data_dir, "documents"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to token files and read back each document's location and checksum."""
    output_dir = new_scratch_path(spark)
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, output_dir, vocabulary_path("word_bpe_49k.json"), end_id=2)
    return _with_checksum(read_token_files(spark, output_dir))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of lines from the documents, keeping the first occurrence."""
    docs = remove_repeated_runs(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of every twentieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and checksum of each piece from :func:`pack_training_sequences`."""
    return _with_checksum(
        pack_training_sequences(read_table(spark, data_dir, "documents"))
    )


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
