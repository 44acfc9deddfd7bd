"""Cluster documents from candidate buckets by the exact Jaccard similarity of their sets.

A skewed bucket may hold a third of the corpus, so all pairs are covered without enumerating them:

1. Documents with identical sets are deduplicated into one *node*.
2. Nodes are hash-partitioned into bounded *blocks* by ``home``, the minimum node id across their
   buckets. Each *tile* (a pair of blocks) compares its full sets in one task and emits only a
   spanning forest. Blocks with the same ``home`` form a tree, so a group of near-duplicates is
   connected in linear time.
3. A bucket is resolved once all its nodes are in one component. In the remaining buckets, nodes
   outside the largest component are screened against all nodes, then probe the blocks that may
   still contain a match. Large components first probe with one representative per bucket, which
   cheaply merges the fragments of a single cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.llm.batches import Rows, map_groups
from spokehouse.operators.graph import connected_components
from spokehouse.operators.joins import lookup_join
from spokehouse.session import CheckpointManager, checkpoint

SKETCH_DTYPE = np.dtype("<u2")

_BLOCK_ELEMENTS = 500_000
_TREE_FANOUT = 8
_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SimilarityStrategy:
    """Configuration for generating and comparing candidates.

    ``buckets`` maps nodes to ``node`` and ``bucket`` rows, and ``to_sets`` converts contents to
    arrays of distinct integers. Two nodes are linked if their Jaccard similarity is at least
    ``threshold``. To pass screening, their sketches must match in at least ``min_agreement``
    positions. ``block_size`` is the approximate maximum number of nodes per block.
    """

    buckets: Callable[[DataFrame], DataFrame]
    to_sets: Callable[[pa.Array], Iterable[np.ndarray]]
    threshold: Fraction
    min_agreement: int = 0
    block_size: int = 128


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a threshold to a ratio of small integers to avoid rounding errors in comparisons."""
    if not 0 < threshold <= 1:
        raise ValueError("A similarity threshold lies above 0 and is at most 1.")
    return Fraction(threshold).limit_denominator(10_000)


def cluster_by_similarity(
    sketches: DataFrame, contents: DataFrame, strategy: SimilarityStrategy
) -> DataFrame:
    """Return ``document``, ``doc_id``, ``size`` and ``component_id`` for each row of ``sketches``.

    ``sketches`` has a ``document`` key, and the ``digest``, ``size`` and ``sketch`` of its set.
    ``contents`` has ``document`` and ``content``. ``component_id`` is the minimum document id in
    the connected component. Documents with empty sets are never linked.
    """
    with CheckpointManager() as checkpoints:
        sketches = checkpoints.keep(sketches).withColumn("doc_id", F.col("document.id"))
        distinct_sets = _first_row_per_key(
            sketches.filter("size > 0"), "digest", F.asc_nulls_last("doc_id")
        )
        nodes = checkpoints.keep(
            distinct_sets.withColumn("node", F.monotonically_increasing_id())
        )
        components = _find_components(nodes, contents, strategy, checkpoints)

        labelled = _with_component(nodes.select("node", "digest", "doc_id"), components)
        min_ids = labelled.groupBy("component").agg(
            F.min("doc_id").alias("component_id")
        )
        clusters = lookup_join(labelled, min_ids, ["component"], "inner").select(
            "digest", "component_id"
        )
        component_id = F.coalesce("component_id", "doc_id").alias("component_id")
        clustered_docs = lookup_join(sketches, clusters, ["digest"])
        return checkpoint(
            clustered_docs.select("document", "doc_id", "size", component_id)
        )


def _find_components(
    nodes: DataFrame,
    contents: DataFrame,
    strategy: SimilarityStrategy,
    checkpoints: CheckpointManager,
) -> DataFrame:
    members = checkpoints.keep(_filter_shared_buckets(strategy.buckets(nodes)))
    node_blocks = checkpoints.keep(_assign_blocks(nodes, members, strategy.block_size))
    deduped_contents = _first_row_per_key(contents, "document", F.col("document"))
    node_contents = checkpoints.keep(
        node_blocks.drop("sketch").join(deduped_contents, "document")
    )

    def merge_components(
        current_components: DataFrame, labelled: DataFrame
    ) -> DataFrame:
        candidates = checkpoints.keep(
            _find_candidate_blocks(labelled, node_blocks, strategy)
        )
        edges = _compute_edges(
            _build_probe_tiles(candidates, node_contents, strategy.block_size), strategy
        )
        return connected_components(edges.union(current_components))

    components = connected_components(
        _compute_edges(_build_intra_bucket_tiles(node_contents), strategy)
    )
    representatives = checkpoints.keep(
        _select_representatives(
            _with_component(members, components), strategy.block_size
        )
    )
    if not representatives.groupBy("bucket").count().filter("count > 1").isEmpty():
        components = merge_components(components, representatives)
    return merge_components(components, _with_component(members, components))


def _first_row_per_key(df: DataFrame, key: str, order: Column) -> DataFrame:
    """Return the first row per key. Hot keys are safe, as Spark also limits before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(key).orderBy(order))
    return df.withColumn("rank", rank).filter("rank = 1").drop("rank")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _slot(count_column: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(count_column))


def _num_blocks(block_size: int) -> Column:
    """Return an aggregate expression for the number of blocks a group of nodes needs."""
    return F.ceil(
        F.greatest(F.count("*") / block_size, F.sum("size") / _BLOCK_ELEMENTS)
    )


def _filter_shared_buckets(members: DataFrame) -> DataFrame:
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("least"), F.count("*").alias("n")
    )
    return lookup_join(members, buckets.filter("n > 1").drop("n"), ["bucket"], "inner")


def _assign_blocks(nodes: DataFrame, members: DataFrame, block_size: int) -> DataFrame:
    """Return candidates with ``home``, its block count (``parts``), ``part`` and ``block``."""
    partition_keys = members.groupBy("node").agg(F.min("least").alias("home"))
    candidates = nodes.select("node", "document", "size", "sketch").join(
        partition_keys, "node"
    )
    block_counts = candidates.groupBy("home").agg(
        _num_blocks(block_size).alias("parts")
    )
    partitioned = lookup_join(candidates, block_counts, ["home"], "inner").withColumn(
        "part", _slot("parts")
    )
    return partitioned.withColumn("block", F.xxhash64("home", "part"))


def _build_intra_bucket_tiles(node_contents: DataFrame) -> DataFrame:
    """Pair each block with its parent in the tree of blocks that share a ``home``."""
    first_child = F.col("part") * _TREE_FANOUT + 1
    children = F.sequence(first_child, first_child + (_TREE_FANOUT - 1))
    tile_indices = F.array_append(
        F.filter(children, lambda child: child < F.col("parts")), F.col("part")
    )
    replicated = node_contents.withColumn("visit", F.explode(tile_indices))
    return replicated.select(
        "node", F.xxhash64("home", "visit").alias("tile"), "content"
    )


def _select_representatives(members: DataFrame, block_size: int) -> DataFrame:
    """Select one node from each (bucket, component) group larger than ``block_size``."""
    representative = F.min_by("node", F.xxhash64("node", "bucket")).alias("node")
    groups = members.groupBy("bucket", "component").agg(
        representative, F.count("*").alias("n")
    )
    return groups.filter(F.col("n") > block_size).drop("n")


def _build_probe_tiles(
    candidates: DataFrame, node_contents: DataFrame, block_size: int
) -> DataFrame:
    """Pair each candidate block with the nodes that probe it, in block-sized batches."""
    batch_counts = candidates.groupBy("block").agg(
        _num_blocks(block_size).alias("turns")
    )
    probes = lookup_join(candidates, batch_counts, ["block"], "inner").select(
        "node", "block", _slot("turns")
    )
    batch_index = F.explode(F.sequence(F.lit(0).cast("long"), F.col("turns") - 1))
    targets = node_contents.join(batch_counts, "block").select(
        "node", "block", batch_index.alias("turn")
    )
    tiles = targets.union(probes).select(
        "node", F.xxhash64("block", "turn").alias("tile")
    )
    return tiles.join(node_contents.select("node", "content"), "node")


def _find_candidate_blocks(
    members: DataFrame, node_blocks: DataFrame, strategy: SimilarityStrategy
) -> DataFrame:
    """Return ``node``, ``size`` and each ``block`` where the node may link to another component.

    Each bucket is screened as a grid of bounded cells: rows partition the nodes outside its largest
    component, and columns partition all of its nodes.
    """
    nodes_per_side = 8 * strategy.block_size
    component_sizes = members.groupBy("bucket", "component").count()
    grids = component_sizes.groupBy("bucket").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"),
        F.ceil((F.sum("count") - F.max("count")) / nodes_per_side).alias("rows"),
        F.ceil(F.sum("count") / nodes_per_side).alias("columns"),
    )
    sketches = node_blocks.select("node", "size", "sketch", "block")
    unresolved_members = lookup_join(
        members, grids.filter("rows > 0"), ["bucket"], "inner"
    )

    def build_cell(row: Column, column: Column, is_probe: bool) -> Column:
        key = F.xxhash64("bucket", row, column)
        return F.struct(key.alias("cell"), F.lit(is_probe).alias("probes"))

    def map_range(count_column: str, func: Callable[[Column], Column]) -> Column:
        return F.transform(
            F.sequence(F.lit(0).cast("long"), F.col(count_column) - 1), func
        )

    target_cells = map_range(
        "rows", lambda row: build_cell(row, _slot("columns"), False)
    )
    probe_cells = map_range(
        "columns", lambda column: build_cell(_slot("rows"), column, True)
    )
    outside_largest = F.col("component") != F.col("largest")
    cells = F.when(outside_largest, F.concat(target_cells, probe_cells)).otherwise(
        target_cells
    )
    cell_members = unresolved_members.join(sketches, "node").select(
        "component", *sketches.columns, F.inline(cells)
    )
    screen = partial(
        _screen_candidates,
        threshold=strategy.threshold,
        agreement=strategy.min_agreement,
    )
    return map_groups(
        cell_members, ["cell"], screen, "node long, size long, block long"
    ).distinct()


def _screen_candidates(
    cell: pa.RecordBatch, threshold: Fraction, agreement: int
) -> Rows:
    nodes, components, blocks, sizes, is_probe = (
        np.asarray(cell[name])
        for name in ("node", "component", "block", "size", "probes")
    )
    values = np.frombuffer(b"".join(cell["sketch"].to_pylist()), SKETCH_DTYPE)
    sketches = values.reshape(len(cell), len(values) // len(cell))
    lower_bounds = sizes * threshold.numerator
    upper_bounds = sizes * threshold.denominator
    for probe in np.flatnonzero(is_probe):
        size_mask = (lower_bounds <= upper_bounds[probe]) & (
            lower_bounds[probe] <= upper_bounds
        )
        candidates = np.flatnonzero(
            ~is_probe & size_mask & (components != components[probe])
        )
        candidates = candidates[
            (sketches[candidates] == sketches[probe]).sum(axis=1) >= agreement
        ]
        for block in set(blocks[candidates].tolist()):
            yield int(nodes[probe]), int(sizes[probe]), block


def _compute_edges(tiles: DataFrame, strategy: SimilarityStrategy) -> DataFrame:
    build_forest = partial(
        _build_spanning_forest, to_sets=strategy.to_sets, threshold=strategy.threshold
    )
    return map_groups(
        tiles, ["tile"], build_forest, "src long, dst long", order=["node"]
    )


def _build_spanning_forest(
    tile: pa.RecordBatch, to_sets: Callable, threshold: Fraction
) -> Rows:
    """Return an edge from each non-root node to the minimum node of its component in the tile."""
    intersections = _intersection_sizes(list(to_sets(tile["content"])))
    sizes = np.diag(intersections)
    unions = sizes[:, None] + sizes - intersections
    adjacency = intersections * threshold.denominator >= unions * threshold.numerator

    indices = labels = np.arange(len(tile))
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, len(tile)).min(axis=1), labels
    ):
        labels = min_labels[min_labels]
    nodes = np.asarray(tile["node"])
    return zip(
        nodes[labels != indices].tolist(), nodes[labels[labels != indices]].tolist()
    )


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute the pairwise intersection size matrix, skipping elements unique to one set."""
    sizes = [len(values) for values in sets]
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    elements = elements[order]
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order]
    equals_previous = np.concatenate([[False], elements[1:] == elements[:-1]])
    is_shared = equals_previous | np.roll(equals_previous, -1)
    set_ids = set_ids[is_shared]
    column_ids = np.cumsum(~equals_previous[is_shared]) - 1

    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for offset in range(0, column_ids.max(initial=-1) + 1, _COLUMN_BATCH_SIZE):
        start, end = np.searchsorted(column_ids, [offset, offset + _COLUMN_BATCH_SIZE])
        incidence = np.zeros((len(sets), column_ids[end - 1] - offset + 1), np.float32)
        incidence[set_ids[start:end], column_ids[start:end] - offset] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return intersections
