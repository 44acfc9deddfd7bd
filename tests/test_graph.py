"""Tests for connected components against known results and PageRank against a direct linear solve."""

import random
from itertools import pairwise

import numpy as np
import pytest

from spokehouse.operators.graph import connected_components, page_rank
from spokehouse.queries.statements import statement
from spokehouse.queries.stations import station_flow_rank
from tests.support import open_export

EDGE_SCHEMA = "src bigint, dst bigint"


def compute_exact_pagerank(edges: list[tuple]) -> dict:
    edges = [edge for edge in edges if None not in edge]
    nodes = sorted({node for edge in edges for node in edge})
    transition_matrix = np.zeros((len(nodes), len(nodes)))
    for source, target in edges:
        transition_matrix[nodes.index(source), nodes.index(target)] += 1
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    teleport_probs = np.full(len(nodes), 0.15 / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - 0.85 * transition_matrix.T, teleport_probs
            ),
        )
    )


def test_connected_components_with_shuffled_chain_star_and_isolated_nodes(frame):
    chain_nodes = random.Random(2).sample(range(300), 300)
    star_edges = [(2000, leaf) for leaf in range(1000, 1100)]
    degenerate_edges = [(-5, -5), (-6, None), (None, -7), (None, None), star_edges[0]]
    expected = dict.fromkeys(chain_nodes, 0) | dict.fromkeys(
        [2000, *range(1000, 1100)], 1000
    )
    components_df = connected_components(
        frame(EDGE_SCHEMA, [*pairwise(chain_nodes), *star_edges, *degenerate_edges])
    )
    assert dict(components_df.collect()) == expected | {-5: -5, -6: -6, -7: -7}


def test_pagerank_with_dangling_nodes_cycles_and_duplicate_edges(frame):
    rng = random.Random(4)
    edges = [(rng.randrange(20), rng.randrange(25)) for _ in range(150)]
    edges += [*pairwise([3, 100, 101, 102, 100]), (200, 200), (201, 202), (None, 300)]
    scores = dict(page_rank(frame(EDGE_SCHEMA, edges)).collect())
    assert scores == pytest.approx(compute_exact_pagerank(edges), rel=1e-8)


@pytest.mark.parametrize("data", ["awkward", "sf0.01"])
def test_station_rank_matches_exact_pagerank(spark, exports, data):
    sql = f"SELECT start_station_id, end_station_id FROM ({statement('stg_trips')})"
    expected = compute_exact_pagerank(open_export(exports[data]).sql(sql).fetchall())
    scores = dict(station_flow_rank(spark, exports[data]).collect())
    assert scores == pytest.approx(expected, rel=1e-8)


def test_empty_graph(frame):
    assert connected_components(frame(EDGE_SCHEMA, [])).isEmpty()
    assert page_rank(frame(EDGE_SCHEMA, [])).isEmpty()
