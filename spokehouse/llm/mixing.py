"""Mix sources to target weights by weighted sampling without replacement.

Each source is first repeated for as many full epochs as fit in its target. The remainder is sampled
with the method of Efraimidis and Spirakis (2006): each document gets an exponential key divided by
its quality weight, and documents are selected in key order until their total size meets the budget.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.llm.words import WORD_PATTERN
from spokehouse.operators.cleaning import with_columns_evaluated_once
from spokehouse.operators.joins import lookup_join
from spokehouse.session import checkpoint, get_shuffle_partitions

_SLICES_PER_PARTITION = 8
_MEASURED_COLUMNS = ["doc_id", "source", "size", "quality"]


def measure_documents(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Compute the input metrics for :func:`plan_mix` when no better quality score is available.

    ``size`` is the word count of the full text, or 0 if the text is null or empty. ``quality`` is
    the ratio of distinct words to total words, so repetitive texts tend to be sampled last.
    """
    text = F.coalesce(docs[text_column], F.lit(""))
    df = docs.select(
        docs[id_column].alias("doc_id"),
        docs[source_column].alias("source"),
        text.alias("text"),
    )
    df = with_columns_evaluated_once(
        df, F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0).alias("words")
    )
    distinct_ratio = F.try_divide(F.size(F.array_distinct("words")), F.size("words"))
    return df.select(
        "doc_id",
        "source",
        F.size("words").cast("long").alias("size"),
        distinct_ratio.alias("quality"),
    )


def plan_mix(
    doc_metrics: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    ``doc_metrics`` has ``doc_id``, ``source``, ``size`` and ``quality``; ``weights`` has ``source``
    and ``weight``. The mix targets ``share`` of the total size, allocated across sources by
    :func:`compute_source_targets`. Each row is returned with ``source_size``, ``target``,
    ``copies`` and ``taken`` (the total size of its copies). Documents are never split, so a source
    deviates from its target by at most half a document.

    Null is a valid source or id. A null size counts as 0. Documents without a positive quality are
    sampled last, and ties go to the smaller id. Duplicate rows are sampled individually. Other
    columns are ignored, and empty input returns no rows. Sampling is deterministic for a given
    ``seed``.
    """
    size = F.coalesce(F.col("size").cast("long"), F.lit(0)).alias("size")
    quality = F.nanvl(F.col("quality").cast("double"), F.lit(0.0))
    df = doc_metrics.select(
        "doc_id", "source", size, F.when(quality > 0, quality).alias("quality")
    )
    unique_docs = checkpoint(
        df.groupBy(*_MEASURED_COLUMNS).agg(F.count("*").alias("rows"))
    )

    sources = unique_docs.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"),
        F.count("*").alias("documents"),
        F.avg("quality").alias("mean_quality"),
    )
    total_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(
        doc_metrics.sparkSession
    )
    num_slices = F.ceil(
        F.col("documents")
        * total_slices
        / F.sum("documents").over(Window.partitionBy())
    )
    sources = compute_source_targets(sources, weights, share, max_epochs).withColumn(
        "slices", num_slices
    )
    unique_docs = lookup_join(
        unique_docs, checkpoint(sources), ["source"], "inner", null_safe=True
    )
    ranked_docs = _with_size_prefix_sum(_with_sampling_keys(unique_docs, seed))

    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    budget = F.col("target") - epochs * F.col("source_size")
    midpoint = F.col("size_before") + (F.col("repeat") - 0.5) * F.col("size")
    copies = (epochs + (midpoint < budget).cast("int")).cast("int")
    return ranked_docs.withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), "rows"))
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        "source",
        copies.alias("copies"),
    )


def compute_source_targets(
    sources: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Add a ``target`` column that allocates ``share`` of the total ``source_size`` by weight.

    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed
    to the other sources by weight. Sources without a positive weight get a target of 0. The
    unpartitioned windows only process one row per source.
    """
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    weight = F.coalesce("weight", F.lit(0))
    cap = F.col("source_size") * max_epochs
    global_window = Window.partitionBy()
    cap_window = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "source")

    # Water-filling: sources reach their caps in this order. Assuming all preceding sources are
    # capped gives a lower bound on the size per unit of weight, and the largest bound is exact.
    remaining_size = (
        F.sum("source_size").over(global_window) * share
        - F.sum(cap).over(cap_window)
        + cap
    )
    remaining_weight = (
        F.sum(weight).over(global_window) - F.sum(weight).over(cap_window) + weight
    )
    lower_bound = F.when(weight > 0, F.try_divide(remaining_size, remaining_weight))
    bounds = lookup_join(
        sources, positive_weights, ["source"], null_safe=True
    ).withColumn("level", lower_bound)
    size_per_weight = F.coalesce(F.max("level").over(global_window), F.lit(0.0))
    return bounds.withColumn("target", F.least(cap, size_per_weight * weight)).drop(
        "level", "weight"
    )


def apply_mix(
    docs: DataFrame, plan: DataFrame, *, id_column: str = "doc_id"
) -> DataFrame:
    """Replicate each row of ``docs`` by its planned number of ``copies``, preserving all columns.

    Rows that share an id, including a null id, each use the rounded mean of their ``copies``.
    """
    counts = plan.groupBy("doc_id").agg(
        F.round(F.avg("copies")).cast("int").alias("copies")
    )
    df = docs.select(docs[id_column].alias("doc_id"), F.struct(docs["*"]).alias("row"))
    # A shuffle hash join avoids broadcasting the corpus-sized counts or sorting the texts.
    positive_counts = counts.filter("copies > 0").hint("shuffle_hash")
    sampled_docs = lookup_join(df, positive_counts, ["doc_id"], "inner", null_safe=True)
    return sampled_docs.select(F.inline(F.array_repeat("row", F.col("copies"))))


def _with_sampling_keys(docs: DataFrame, seed: int) -> DataFrame:
    """Add the sampling ``key`` and its ``slice``, a key range partition within the source.

    Keys of average-quality documents are uniform across slices, and larger sources get more slices.
    """
    bits = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12)
    uniform = (bits + 0.5) / float(1 << 52)
    key = F.coalesce(-F.log(uniform) / F.col("quality"), F.lit(float("inf")))
    quantile = -F.expm1(-key * F.col("mean_quality"))
    return docs.withColumns(
        {"key": key, "slice": F.coalesce(F.floor(quantile * F.col("slices")), "slices")}
    )


def _with_size_prefix_sum(docs: DataFrame) -> DataFrame:
    """Add a per-source prefix sum of sizes, in two stages so that no task sorts a whole source."""
    size = F.col("size") * F.col("rows")
    totals = docs.groupBy("source", "slice").agg(F.sum(size).alias("total"))
    offset = F.sum("total").over(Window.partitionBy("source").orderBy("slice")) - F.col(
        "total"
    )
    slice_offsets = totals.select("source", "slice", offset.alias("earlier"))
    slice_window = Window.partitionBy("source", "slice").orderBy(
        "key", *_MEASURED_COLUMNS
    )
    local_sums = docs.withColumn("within", F.sum(size).over(slice_window) - size)
    joined = lookup_join(
        local_sums, slice_offsets, ["source", "slice"], "inner", null_safe=True
    )
    return joined.withColumn("size_before", F.col("earlier") + F.col("within"))
