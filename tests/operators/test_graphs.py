"""Test the graph algorithms against brute-force reference implementations."""

from itertools import pairwise, permutations

import numpy as np
import pytest

from skytally.operators.graphs.components import connected_components
from skytally.operators.graphs.pagerank import pagerank
from skytally.operators.graphs.paths import find_shortest_paths
from tests.building import make_df
from tests.comparing import assert_rows_equal

# Two graphs. The first has a cycle with an equal-cost shortcut, a costly direct edge, a sink node and a disconnected component.
GRAPHS = {
    "first": {"ab": 1, "bc": 2, "ac": 3, "cd": 1, "ad": 9, "da": 4, "de": 2, "xy": 5},
    "second": {"ba": 7},
}


def make_edges_df(spark, graphs):
    edges = [
        (name, *endpoints, weight)
        for name, graph in graphs.items()
        for endpoints, weight in graph.items()
    ]
    return make_df(spark, "graph string, src string, dst string, weight long", edges)


def test_shortest_paths_match_brute_force(spark):
    shortest = {}
    for name, graph in GRAPHS.items():
        nodes = set("".join(graph))
        for path in (
            path
            for length in range(2, len(nodes) + 1)
            for path in permutations(nodes, length)
        ):
            weights = [graph.get(a + b) for a, b in pairwise(path)]
            if None not in weights:
                key, candidate = (name, path[0], path[-1]), (sum(weights), len(weights))
                shortest[key] = min(shortest.get(key, candidate), candidate)
    assert_rows_equal(
        find_shortest_paths(make_edges_df(spark, GRAPHS), ["graph"]),
        [key + shortest[key] for key in shortest],
    )


@pytest.mark.parametrize(("damping", "links_per_part"), [(0.85, 100), (0.15, 1)])
def test_pagerank_matches_linear_system_solution(
    spark, monkeypatch, damping, links_per_part
):
    monkeypatch.setattr(
        "skytally.operators.graphs.pagerank._LINKS_PER_PART", links_per_part
    )
    expected = []
    for name, graph in GRAPHS.items():
        nodes = sorted(set("".join(graph)))
        weights = np.array([[graph.get(a + b, 0) for b in nodes] for a in nodes], float)
        weights[weights.sum(axis=1) == 0] = 1
        transition_matrix = (weights / weights.sum(axis=1, keepdims=True)).T
        scores = np.linalg.solve(
            np.eye(len(nodes)) - damping * transition_matrix,
            np.full(len(nodes), (1 - damping) / len(nodes)),
        )
        expected += [(name, node, score) for node, score in zip(nodes, scores)]
    scores_df = pagerank(
        make_edges_df(spark, GRAPHS), ["graph"], damping, tolerance=1e-8
    )
    assert_rows_equal(scores_df, expected, tolerance=1e-6)


def test_connected_components(spark):
    chain, star = "qgnckrbhpelmdfj", "stuvw"
    edges = (
        [a + b for a, b in pairwise(chain)]
        + ["z" + node for node in star]
        + ["gq", "aa"]
    )
    edges_df = make_edges_df(
        spark, {"first": dict.fromkeys(edges, 1), "second": {"za": 1}}
    )
    components = [
        ("first", chain),
        ("first", star + "z"),
        ("first", "a"),
        ("second", "az"),
    ]
    expected = [
        (name, node, min(nodes), len(nodes))
        for name, nodes in components
        for node in nodes
    ]
    assert_rows_equal(connected_components(edges_df, ["graph"]), expected)


def test_connected_components_of_random_graph_without_broadcasts(spark, no_broadcasts):
    edges = np.random.default_rng(1).integers(300, size=(220, 2)).tolist()
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node |= dict.fromkeys(merged, merged)
    edges_df = make_df(
        spark, "graph string, src long, dst long", [("random", *edge) for edge in edges]
    )
    expected = [
        ("random", node, min(nodes), len(nodes))
        for node, nodes in component_by_node.items()
    ]
    assert_rows_equal(connected_components(edges_df, ["graph"]), expected)
