"""Connected components and PageRank over an edge table ``(src, dst)``.

Both iterate with joins and partial aggregates, so a high-degree node's edges are never collected in
one task. Both truncate lineage with reliable checkpoints, each released once the next is written.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.joins import lookup_join
from spokehouse.session import CheckpointManager, checkpoint

_STEPS_PER_CYCLE = 8


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr(
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    )


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("src").agg(F.min("dst").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours_df = _get_min_neighbours(edges_df).withColumnRenamed("src", "dst")
    return (
        lookup_join(edges_df, min_neighbours_df, ["dst"])
        .selectExpr("src", "coalesce(least, dst) AS dst")
        .distinct()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined_df = lookup_join(edges_df, _get_min_neighbours(edges_df), ["src"])
    return joined_df.selectExpr(
        "IF(dst = least, src, dst) AS src", "least AS dst"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    not_converged = F.expr("min(dst) < src AND count(*) > 1 AS unsettled")
    return (
        _symmetrize_edges(edges_df)
        .groupBy("src")
        .agg(not_converged)
        .filter("unsettled")
        .isEmpty()
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``: the minimum connected node, ignoring direction.

    An edge with a null endpoint only adds its other node. Edges always point from the larger node
    to the smaller while large-star and small-star steps alternate (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014), so long chains take logarithmically many passes.
    """
    directed_df = edges_df.selectExpr(
        "greatest(src, dst) AS src", "least(src, dst) AS dst"
    )
    with CheckpointManager() as checkpoints:
        distinct_edges_df = checkpoints.keep(directed_df.dropna().distinct())
        stars_df = distinct_edges_df.filter("src != dst")
        while not _is_star_forest(stars_df):
            stars_df = checkpoints.keep(
                _small_star(_large_star(stars_df)), replacing=stars_df
            )
        self_loops_df = _symmetrize_edges(distinct_edges_df).selectExpr(
            "src", "src AS dst"
        )
        by_node = self_loops_df.unionByName(stars_df).groupBy(
            F.col("src").alias("node")
        )
        return checkpoint(by_node.agg(F.min("dst").alias("component")))


def page_rank(
    edges_df: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each ``node`` and its ``score``, the stationary probability of a damped random walk.

    Duplicate edges add weight, and dangling nodes teleport to any node. Scores are proportional
    to the solution of ``x = 1 + Mx``, where ``M`` is the damped transition matrix. The maximum
    residual of that equation bounds every node's relative error, so iteration continues until it
    is below ``tolerance``.

    Plain power iteration would need over a hundred joins to converge. Instead, each cycle runs a
    few steps and restarts from the combination of iterates that minimises the residual (reduced
    rank extrapolation). Only a small Gram matrix is collected to the driver to find it.
    """
    with CheckpointManager() as checkpoints:
        transitions_df = checkpoints.keep(
            _compute_transition_weights(edges_df, damping)
        )
        ranks_df = _solve_page_rank(transitions_df, damping, tolerance, checkpoints)
        score = F.col("x") / ranks_df.agg(F.sum("x")).scalar()
        return checkpoint(
            ranks_df.select(F.col("src").alias("node"), score.alias("score"))
        )


def _solve_page_rank(
    transitions_df: DataFrame,
    damping: float,
    tolerance: float,
    checkpoints: CheckpointManager,
) -> DataFrame:
    ranks_df = transitions_df.filter("src = dst").selectExpr(
        "src", f"{1 / (1 - damping)!r}D AS x"
    )
    residual_cols = [f"r{step}" for step in range(_STEPS_PER_CYCLE)]
    residual_bound, checkpoint_df = np.inf, None
    while True:
        residuals_df = _apply_transition_matrix(
            ranks_df, transitions_df, "x", "r0"
        ).withColumn("r0", F.expr("1 + r0 - x"))
        for input_col, output_col in zip(residual_cols, residual_cols[1:]):
            residuals_df = _apply_transition_matrix(
                residuals_df, transitions_df, input_col, output_col
            )
        residuals_df = checkpoint_df = checkpoints.keep(
            residuals_df, replacing=checkpoint_df
        )

        inner_products_sql = ", ".join(
            f"coalesce(sum({a} * {b}), 0D)"
            for a in residual_cols
            for b in residual_cols
        )
        gram, total_residual, max_residual = residuals_df.selectExpr(
            f"array({inner_products_sql})",
            "coalesce(sum(abs(r0)), 0D)",
            f"coalesce(max(abs({residual_cols[-1]})), 0D)",
        ).first()
        # Disable extrapolation permanently if it falls behind power iteration's guaranteed rate.
        extrapolate = tolerance < max_residual and total_residual < residual_bound
        residual_bound = (
            total_residual * damping**_STEPS_PER_CYCLE if extrapolate else 0.0
        )
        weights = (
            _solve_residual_weights(gram) if extrapolate else [1.0] * _STEPS_PER_CYCLE
        )
        update_sql = " + ".join(
            f"{weight!r}D * {name}" for weight, name in zip(weights, residual_cols)
        )
        ranks_df = residuals_df.selectExpr("src", f"x + {update_sql} AS x")
        if max_residual <= tolerance:
            return ranks_df


def _compute_transition_weights(edges_df: DataFrame, damping: float) -> DataFrame:
    """Compute damped transition probabilities, adding a zero-weight self-loop where missing."""
    with_self_loops_df = (
        edges_df.dropna(subset=["src", "dst"])
        .groupBy("src", "dst")
        .count()
        .selectExpr(
            "stack(3, src, dst, count, src, src, 0L, dst, dst, 0L) AS (src, dst, weight)"
        )
    )
    weights_df = with_self_loops_df.groupBy("src", "dst").agg(
        F.sum("weight").alias("weight")
    )
    out_degrees_df = weights_df.groupBy("src").agg(F.sum("weight").alias("outgoing"))
    return lookup_join(weights_df, out_degrees_df, ["src"]).selectExpr(
        "src", "dst", f"{damping!r}D * weight / greatest(outgoing, 1) AS share"
    )


def _apply_transition_matrix(
    state_df: DataFrame, transitions_df: DataFrame, input_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col = M * input_col``, preserving existing columns via each node's self-loop."""
    passthrough_exprs = [
        f"max(IF(src = dst, {name}, NULL)) AS {name}" for name in state_df.columns[1:]
    ]
    return (
        lookup_join(transitions_df, state_df, ["src"], "inner")
        .groupBy("dst")
        .agg(
            *map(
                F.expr,
                [*passthrough_exprs, f"sum(share * {input_col}) AS {output_col}"],
            )
        )
        .withColumnRenamed("dst", "src")
    )


def _solve_residual_weights(inner_products: list[float]) -> list[float]:
    """Return each residual's weight in the combination of iterates that minimises the residual."""
    gram = np.reshape(inner_products, (_STEPS_PER_CYCLE, _STEPS_PER_CYCLE))
    scale = 1 / np.sqrt(np.diag(gram))
    scaled_gram = gram * np.outer(scale, scale) + 1e-13 * np.eye(_STEPS_PER_CYCLE)
    coefficients = scale * np.linalg.solve(scaled_gram, scale)
    return np.cumsum((coefficients / coefficients.sum())[::-1])[::-1].tolist()
