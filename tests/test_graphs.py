"""Test each graph algorithm both task-locally and with a row limit that forces larger graphs onto distributed joins."""

from pathlib import Path

import numpy as np
import pytest

from quorate.operators.gram import k_means, principal_direction
from quorate.operators.graphs import (
    TASK_ROWS,
    connected_components,
    multi_source_bfs,
    pagerank,
)
from quorate.session import get_checkpoint_dir
from tests.comparison import assert_same_rows, collect_sorted

pytestmark = pytest.mark.parametrize(
    "task_rows", [TASK_ROWS, 1], ids=["in_tasks", "by_joins"]
)
SCHEMA = "graph long, a string, b string, value double"
ISOLATED_NODE = [(2, "a", None, 0.0)]


def make_graph(nodes, *edges, sources=""):
    return [(1, node, None, float(node in sources)) for node in nodes] + [
        (1, a, b, 1.0) for a, b in edges
    ]


def add_reverse_edges(*edges):
    return [*edges, *(edge[::-1] for edge in edges)]


def make_gram_matrix(graph_id, vectors):
    dot_products = [
        (graph_id, a, b, float(np.dot(u, v)))
        for a, u in vectors.items()
        for b, v in vectors.items()
    ]
    return [(graph_id, name, None, 1.0) for name in vectors] + [
        row for row in dot_products if row[3]
    ]


def test_connected_components_include_transitive_neighbours(spark, task_rows):
    graphs = spark.createDataFrame(
        make_graph("abcdefg", *add_reverse_edges("ea", "eb", "bd", "cf"))
        + ISOLATED_NODE,
        SCHEMA,
    )
    expected = [
        (1, node, component[0], len(component))
        for component in ("abde", "cf", "g")
        for node in component
    ]
    assert_same_rows(
        connected_components(graphs, task_rows).collect(), [*expected, (2, "a", "a", 1)]
    )


def test_iteration_keeps_only_input_and_result_checkpoints(spark, task_rows):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_markers = set(checkpoint_dir.rglob("_SUCCESS"))
    graphs = spark.createDataFrame(
        make_graph("abc", *add_reverse_edges("ab", "bc")), SCHEMA
    )
    assert connected_components(graphs, task_rows).filter("size = 3").count() == 3
    assert len(set(checkpoint_dir.rglob("_SUCCESS")) - existing_markers) <= 2


def test_bfs_returns_smallest_predecessor_on_shortest_path(spark, task_rows):
    edges = add_reverse_edges("ed", "ec", "da", "ca", "ab", "cd")
    graphs = spark.createDataFrame(
        make_graph("abcdef", *edges, sources="e") + ISOLATED_NODE, SCHEMA
    )
    assert collect_sorted(multi_source_bfs(graphs, task_rows)) == [
        (1, "a", 2, "c"),
        (1, "b", 3, "a"),
        (1, "c", 1, "e"),
        (1, "d", 1, "e"),
        (1, "e", 0, None),
        (1, "f", None, None),
        (2, "a", None, None),
    ]


def test_pagerank_redistributes_dangling_node_rank_uniformly(spark, task_rows):
    graphs = spark.createDataFrame(
        make_graph("abc", "ab", "ac", "ba") + ISOLATED_NODE, SCHEMA
    )
    transition_matrix = np.array(
        [[0, 1 / 2, 1 / 2], [1, 0, 0], [1 / 3, 1 / 3, 1 / 3]]
    ).T
    scores = np.linalg.solve(np.eye(3) - 0.25 * transition_matrix, np.full(3, 0.75 / 3))
    expected = [
        *((1, node, score) for node, score in zip("abc", scores)),
        (2, "a", 1.0),
    ]
    assert_same_rows(
        pagerank(graphs, damping=0.25, tolerance=1e-10, task_rows=task_rows).collect(),
        expected,
    )


def test_principal_direction_matches_svd(spark, task_rows):
    vectors = {
        "a": [1, 1, 1, 1, 1],
        "b": [1, 1, 1, 1, 0],
        "c": [-1, -1, -1, -1, 0],
        "d": [0, 0, 0, 0, 0],
    }
    graphs = spark.createDataFrame(
        make_gram_matrix(1, vectors)
        + ISOLATED_NODE
        + make_gram_matrix(3, {"a": [1, -1], "b": [1, -1]}),
        SCHEMA,
    )
    matrix = np.array(list(vectors.values()))
    u, singular_values, _ = np.linalg.svd(matrix - matrix.mean(axis=0))
    explained_variance_ratio = singular_values[0] ** 2 / (singular_values**2).sum()
    actual = collect_sorted(principal_direction(graphs, task_rows))
    assert [row[2] for row in actual] == pytest.approx(
        [*u[:, 0] * np.sign(u[2, 0]), 0, 0, 0], abs=1e-4
    )
    assert [row[3] for row in actual] == pytest.approx(
        [explained_variance_ratio] * 4 + [0] * 3
    )


def test_k_means_limits_cluster_count_to_distinct_vectors(spark, task_rows):
    vectors = {"a": [9, 0], "b": [9, 2], "c": [-9, 0], "d": [0, 0], "e": [0, 1]}
    graphs = spark.createDataFrame(
        make_gram_matrix(1, vectors)
        + ISOLATED_NODE
        + make_gram_matrix(3, {"a": [1], "b": [0], "c": [1]}),
        SCHEMA,
    )
    assert collect_sorted(k_means(graphs, 3, task_rows)) == [
        (1, "a", "a", 1.0),
        (1, "b", "a", 1.0),
        (1, "c", "c", 0.0),
        (1, "d", "d", 0.25),
        (1, "e", "d", 0.25),
        (2, "a", "a", 0.0),
        (3, "a", "a", 0.0),
        (3, "b", "b", 0.0),
        (3, "c", "a", 0.0),
    ]
