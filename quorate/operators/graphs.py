"""Algorithms over many independent graphs, most of which are small but any of which may be very large.

A graph DataFrame has the columns ``graph``, ``a``, ``b`` and ``value``. A row with a null ``b`` declares
the node ``a``; any other row is an edge from ``a`` to ``b``. Iterative joins cost a shuffle per iteration,
so each graph that passes a size check is processed in a single task, and only the rest use distributed joins.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, when

from quorate.operators.skew import join_sized, join_skewed
from quorate.session import StoreStep, materialize, working_tables

# Maximum number of node and edge rows for a single task: about 200 MB including node names.
TASK_ROWS = 2_000_000
NODE_KEY = ["graph", "node"]
CHECKPOINT_INTERVAL = 8


class Graph:
    """An in-memory graph within one task. Nodes are indexed in code point order and edges are sorted by endpoints."""

    def __init__(self, table: pa.Table):
        is_node = pc.is_null(table["b"])
        nodes = table.filter(is_node).sort_by("a")
        edges = table.filter(pc.invert(is_node))
        self.names = nodes["a"].combine_chunks()
        self.size = len(self.names)
        self.node_value = nodes["value"].to_numpy()
        a, b = (
            pc.index_in(edges[endpoint], self.names).to_numpy()
            for endpoint in ("a", "b")
        )
        order = np.lexsort((b, a))
        self.a = a[order]
        self.b = b[order]
        self.value = edges["value"].to_numpy()[order]

    def propagate(self, vector: np.ndarray) -> np.ndarray:
        """For each node, sum the edge value times the source's ``vector`` entry over all incoming edges."""
        return np.bincount(self.b, self.value * vector[self.a], self.size).astype(float)


def to_graph_rows(
    df: DataFrame,
    graph: str,
    src: str,
    dst: str | None = None,
    value: Column | float = 1.0,
) -> DataFrame:
    """Convert rows to the graph DataFrame schema, as edges or, if ``dst`` is omitted, as nodes."""
    dst_expr = col(dst) if dst else lit(None).cast("string")
    return df.select(graph, src, dst_expr, lit(value).cast("double")).toDF(
        "graph", "a", "b", "value"
    )


def run_graph_algorithm(
    graphs: DataFrame,
    local_fn: Callable[[Graph], dict[str, np.ndarray | pa.Array]],
    distributed_fn: Callable[[DataFrame, DataFrame, StoreStep], DataFrame],
    result_schema: str,
    task_rows: int,
) -> DataFrame:
    """Run ``local_fn`` on each small graph and ``distributed_fn(nodes, edges, store)`` on the oversized ones.

    Returns one row per node with the ``result_schema`` columns. Intermediate tables stored by ``distributed_fn``
    are deleted as soon as its result is written.
    """

    def run_local(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        graph = Graph(table)
        return pa.table(
            {
                "graph": pa.repeat(key[0], graph.size),
                "node": graph.names,
                **local_fn(graph),
            }
        )

    schema = f"graph {graphs.schema['graph'].dataType.simpleString()}, node string, {result_schema}"
    graphs = materialize(graphs, "graphs")
    oversized = (
        graphs.groupBy("graph").count().filter(col("count") > task_rows).select("graph")
    )
    if oversized.isEmpty():
        return graphs.groupBy("graph").applyInArrow(run_local, schema)
    small, large = (
        join_skewed(graphs, oversized, ["graph"], how, spread_by=["a", "b"])
        for how in ("anti", "semi")
    )
    with working_tables(graphs.sparkSession) as store:
        large = store(large)
        nodes = large.filter(col("b").isNull()).select(
            "graph", col("a").alias("node"), "value"
        )
        large_results = materialize(
            distributed_fn(nodes, large.filter(col("b").isNotNull()), store),
            "large-graphs",
        )
    return (
        small.groupBy("graph")
        .applyInArrow(run_local, schema)
        .unionByName(large_results)
    )


def send_messages(senders: DataFrame, edges: DataFrame) -> DataFrame:
    """Join each sender's columns to its outgoing edges. In the result, ``a`` is the sender and ``node`` the receiver."""
    messages = join_sized(edges, senders.withColumnRenamed("node", "a"), ["graph", "a"])
    return messages.withColumnRenamed("b", "node")


def with_graph_totals(
    nodes: DataFrame, store: StoreStep, *aggs: Column, by: tuple[str, ...] = ("graph",)
) -> DataFrame:
    """Join per-graph aggregates onto each node, avoiding a window over the whole graph."""
    return join_skewed(
        nodes, store(nodes.groupBy(*by).agg(*aggs)), by, spread_by=["node"]
    )


def _components_local(graph: Graph) -> dict:
    labels = np.arange(graph.size)
    while True:
        new_labels = labels.copy()
        np.minimum.at(new_labels, labels[graph.b], labels[graph.a])
        new_labels = new_labels[new_labels]
        if np.array_equal(new_labels, labels):
            return {
                "component": graph.names.take(labels),
                "size": np.bincount(labels)[labels],
            }
        labels = new_labels


def _components_distributed(
    nodes: DataFrame, edges: DataFrame, store: StoreStep
) -> DataFrame:
    labels = changed = nodes.select(*NODE_KEY, col("node").alias("component"))
    while not changed.isEmpty():
        candidate_labels = (
            send_messages(changed, edges)
            .groupBy(*NODE_KEY)
            .agg(F.min("component").alias("offer"))
        )
        updated = join_sized(labels, candidate_labels, NODE_KEY, "left").select(
            *NODE_KEY,
            least("component", "offer").alias("component"),
            (col("offer") < col("component")).alias("new"),
        )
        updated = store(updated)
        labels = updated.drop("new")
        changed = updated.filter("new").drop("new")
    return with_graph_totals(
        labels, store, count("*").alias("size"), by=("graph", "component")
    )


def connected_components(graphs: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Return each node's ``component``, labeled by its smallest node ID, and its ``size``. Edges must be symmetric."""
    return run_graph_algorithm(
        graphs,
        _components_local,
        _components_distributed,
        "component string, size bigint",
        task_rows,
    )


def _bfs_local(graph: Graph) -> dict:
    hops = np.where(graph.node_value > 0, 0, -1).astype(np.int32)
    parents = np.full(graph.size, graph.size - 1)
    depth = 0
    while (frontier_edges := (hops[graph.a] == depth) & (hops[graph.b] < 0)).any():
        depth += 1
        np.minimum.at(parents, graph.b[frontier_edges], graph.a[frontier_edges])
        hops[graph.b[frontier_edges]] = depth
    return {
        "hops": pa.array(hops, mask=hops < 0),
        "via": graph.names.take(pa.array(parents, mask=hops <= 0)),
    }


def _bfs_distributed(nodes: DataFrame, edges: DataFrame, store: StoreStep) -> DataFrame:
    state = nodes.select(
        *NODE_KEY,
        when(col("value") > 0, 0).alias("hops"),
        lit(None).cast("string").alias("via"),
    )
    depth = 0
    while not (
        frontier := state.filter(col("hops") == depth).select(*NODE_KEY)
    ).isEmpty():
        depth += 1
        candidate_parents = (
            send_messages(frontier, edges)
            .groupBy(*NODE_KEY)
            .agg(F.min("a").alias("offer"))
        )
        newly_visited = col("hops").isNull() & col("offer").isNotNull()
        updated = join_sized(state, candidate_parents, NODE_KEY, "left").select(
            *NODE_KEY,
            when(newly_visited, depth).otherwise(col("hops")).alias("hops"),
            when(newly_visited, col("offer")).otherwise(col("via")).alias("via"),
        )
        state = store(updated)
    return state


def multi_source_bfs(graphs: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Return each node's ``hops`` from the nearest positive-valued node, and its smallest BFS parent as ``via``."""
    return run_graph_algorithm(
        graphs, _bfs_local, _bfs_distributed, "hops int, via string", task_rows
    )


def _pagerank_local(graph: Graph, damping: float, steps: int) -> dict:
    out_weights = np.bincount(graph.a, graph.value, graph.size)
    scale = damping / np.where(out_weights > 0, out_weights, 1)
    ranks = np.ones(graph.size)
    for _ in range(steps):
        ranks = 1 + graph.propagate(ranks * scale)
    return {"score": ranks / ranks.sum()}


def _pagerank_distributed(
    nodes: DataFrame, edges: DataFrame, store: StoreStep, damping: float, steps: int
) -> DataFrame:
    out_weights = edges.groupBy("graph", "a").agg(F.sum("value").alias("outflow"))
    transition_prob = (damping * col("value") / col("outflow")).alias("value")
    edges = store(
        join_sized(edges, out_weights, ["graph", "a"]).select(
            "graph", "a", "b", transition_prob
        )
    )
    ranks = initial_ranks = nodes.select(*NODE_KEY, lit(1.0).alias("visits"))
    for step in range(1, steps + 1):
        contributions = send_messages(ranks, edges).select(
            *NODE_KEY, col("visits") * col("value")
        )
        ranks = (
            initial_ranks.union(contributions)
            .groupBy(*NODE_KEY)
            .agg(F.sum("visits").alias("visits"))
        )
        if step % CHECKPOINT_INTERVAL == 0 or step == steps:
            ranks = store(ranks)
    with_totals = with_graph_totals(ranks, store, F.sum("visits").alias("all_visits"))
    return with_totals.select(
        *NODE_KEY, (col("visits") / col("all_visits")).alias("score")
    )


def pagerank(
    graphs: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Compute each node's PageRank ``score``, normalized to sum to 1 per graph.

    Teleportation and dangling nodes both restart a random walk uniformly over the graph. Scores are therefore
    proportional to the expected visit counts of one walk from every node, so no iteration needs a graph-wide total.
    """
    params = {"damping": damping, "steps": math.ceil(math.log(tolerance, damping))}
    local_fn = partial(_pagerank_local, **params)
    distributed_fn = partial(_pagerank_distributed, **params)
    return run_graph_algorithm(
        graphs, local_fn, distributed_fn, "score double", task_rows
    )
