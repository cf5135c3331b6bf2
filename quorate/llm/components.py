"""Connected components over links between distinct contents, and assignment of a component to every row.

Each task first contracts a bounded partition of the edges into stars. Alternating large-star and small-star steps
(Kiveris et al., 2014) then merge the stars across tasks. No step collects a node's neighbours or a whole component,
so both can be arbitrarily large.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, least, lit, pmod, when

from quorate.llm.arrays import is_run_start, union_components
from quorate.llm.frames import Materializer, in_tasks
from quorate.operators.skew import join_skewed, with_group_totals
from quorate.session import materialize

# Two 64-bit hashes that together identify a row's content.
DIGEST_COLUMNS = ["key", "check"]
LINKS_PER_TASK = 500_000


def _contract_to_stars(links: pa.Table) -> pa.RecordBatch:
    """Contract each connected component of ``links`` into a star rooted at its minimum node."""
    endpoints = pa.concat_arrays([*links["node"].chunks, *links["root"].chunks])
    ranks = [
        pc.rank(field, tiebreaker="dense").to_numpy() for field in endpoints.flatten()
    ]
    order = np.lexsort(ranks[::-1])
    is_new = is_run_start(*(rank[order] for rank in ranks))
    node_ids = np.empty(len(endpoints), np.int64)
    node_ids[order] = np.cumsum(is_new) - 1
    nodes = endpoints.take(order[is_new])
    roots = np.arange(is_new.sum())
    union_components(roots, *np.split(node_ids, 2))
    leaves = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {"node": nodes.take(leaves), "root": nodes.take(roots[leaves])}
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_totals(edges, ["node"], spread_by=["root"], least=(F.min, "root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = _with_min_neighbour(edges.union(edges.select("root", "node")))
    larger_neighbours = symmetric_edges.filter(col("root") > col("node"))
    return larger_neighbours.select(
        col("root").alias("node"), least("node", "least").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        _with_min_neighbour(edges)
        .select(source.alias("node"), col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether no node has multiple outgoing edges, or both an outgoing and an incoming edge."""
    endpoints = edges.select("node", lit(True).alias("points")).union(
        edges.select("root", lit(False))
    )
    node_flags = endpoints.groupBy("node").agg(
        (bool_or("points") & (count("*") > 1)).alias("tangled")
    )
    return node_flags.filter("tangled").count() == 0


def connected_components(links: DataFrame, store: Materializer) -> DataFrame:
    """Rewrite ``(node, root)`` links between row keys so that each root is the minimum key of its component."""
    n_tasks = links.count() // LINKS_PER_TASK + 1
    bucketed_links = links.withColumn("task", pmod(F.hash("node", "root"), n_tasks))
    edges = store(in_tasks(bucketed_links, n_tasks, _contract_to_stars, links.schema))
    while not _is_star_forest(edges):
        edges = store(_small_star(store(_large_star(edges))))
    return edges


def deduplicate_by_digest(rows: DataFrame, *columns: str) -> DataFrame:
    """Return one row per digest, with its minimum ``row`` key as ``node`` and its row count as ``copies``."""
    grouped = rows.filter(col("key").isNotNull()).groupBy(*DIGEST_COLUMNS, *columns)
    return grouped.agg(F.min("row").alias("node"), count("*").alias("copies"))


def assign_components(
    rows: DataFrame, contents: DataFrame, links: DataFrame, store: Materializer
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to rows that have a ``row`` key and ``DIGEST_COLUMNS``.

    ``links`` holds the per-task summaries that a similarity join emits instead of pairs: a ``node`` from the
    deduplicated ``contents``, a ``root`` it is connected to, and the ``n_links`` to other rows that the task found.
    Exact duplicates are linked to each other. A row with a null digest has no links.
    """
    roots = connected_components(links.select("node", "root"), store)
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked = (
        contents.join(degrees.hint("merge"), "node", "left")
        .join(roots.hint("merge"), "node", "left")
        .select(
            *DIGEST_COLUMNS,
            coalesce("root", "node").alias("root"),
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
        .filter(col("n_links") > 0)
    )
    root = coalesce("root", "row")
    assigned = join_skewed(
        rows, store(linked), DIGEST_COLUMNS, "left", spread_by=["row"]
    ).withColumns(
        {
            "n_links": coalesce("n_links", lit(0)),
            "component_id": root["id"],
            "kept": root == col("row"),
        }
    )
    return materialize(assigned.drop("root", *DIGEST_COLUMNS), "groups")
