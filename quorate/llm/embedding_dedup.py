"""Exact near-duplicate detection for embeddings, using dual-tree traversal of cover trees.

The top level of the tree is distributed across the cluster. Each distinct vector is assigned to the cell of its nearest
pivot, and the cell's radius is halved as long as it still covers most of its vectors. Uncovered outliers go to a shared
cell so that they do not inflate any radius. Each cell is sorted by its vectors' next nearest pivots and split into
blocks of bounded size, and each block becomes a cover tree.

Two trees are compared only if their roots are within range and each has a vector within range of the other's cell, and
only those vectors are shuffled. One task traverses each candidate block pair and emits link counts and spanning edges
instead of all matching pairs.

Pruning effectiveness depends on the data. For vectors spread uniformly over many dimensions, no exact bound can prune,
and the traversal degrades to blocked matrix products with quadratic cost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    from_json,
    get,
    greatest,
    least,
    lit,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from quorate.llm import cover_tree
from quorate.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    find_runs,
    is_run_start,
    to_struct_array,
    union_components,
)
from quorate.llm.components import (
    DIGEST_COLUMNS,
    deduplicate_by_digest,
    assign_components,
)
from quorate.llm.cover_tree import CoverTree
from quorate.llm.frames import (
    Materializer,
    sample_by_hash,
    apply_in_chunks,
    row_key,
    steps,
    with_struct_fields,
)
from quorate.operators.skew import join_sized, join_skewed
from quorate.session import get_shuffle_partitions

MOST_PIVOTS = 1024
MOST_PIVOT_NUMBERS = 4_000_000
# Target cell size as a fraction of the block size, so that most cells fit in one block.
CELL_FILL = 0.7
# Minimum fraction of the vectors assigned to a pivot that its cell's radius must cover.
COVERED_SHARE = 0.8
# Cells smaller than this fraction of a block are not worth comparing separately and are merged into the outlier cell.
LEAST_FILL = 1 / 16
OUTLIERS = MOST_PIVOTS
# Number of nearest pivots encoded in the path, the sort key within a cell.
PATH_PIVOTS = 4
PLACE = "cell int, path long, distance double"
CARRIED = ["node", "copies", "vector", "cell"]
TREE = "block long, place long, level long, targets array<int>, radius double, centre array<double>"


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return is_finite & exists(vector, lambda x: x != 0)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _place(vectors: pa.Array, pivots: np.ndarray) -> pa.Array:
    """Return cell assignments as ``PLACE`` structs. Vectors whose length differs from the pivots' get cell ``-length``."""
    lengths = vectors.value_lengths().to_numpy()
    cells = -lengths
    paths = np.zeros(len(vectors), np.int64)
    distances = np.zeros(len(vectors))
    if (has_pivot_length := lengths == pivots.shape[1]).any():
        points = cover_tree.l2_normalize(_to_matrix(vectors.filter(has_pivot_length)))
        cosines = points @ pivots.T
        cells[has_pivot_length] = cosines.argmax(axis=1)
        distances[has_pivot_length] = np.linalg.norm(
            points - pivots[cells[has_pivot_length]], axis=1
        )
        for _ in range(PATH_PIVOTS):
            nearest = cosines.argmax(axis=1)
            paths[has_pivot_length] = paths[has_pivot_length] * len(pivots) + nearest
            cosines[np.arange(len(points)), nearest] = -np.inf
    return to_struct_array(cell=cells, path=paths, distance=distances)


def _sample_pivots(vectors: DataFrame, block_rows: int) -> np.ndarray:
    """Sample a bounded number of pivots from vectors of the most common length. This affects speed, not results."""
    most_common = (
        vectors.groupBy(F.size("vector").alias("length"))
        .count()
        .orderBy(desc("count"), "length")
        .first()
    )
    if most_common is None:
        return np.zeros((0, 0))
    length, n_vectors = most_common
    n_pivots = min(
        math.ceil(n_vectors / (CELL_FILL * block_rows)),
        MOST_PIVOTS,
        MOST_PIVOT_NUMBERS // length + 1,
    )
    sample = sample_by_hash(
        vectors.filter(F.size("vector") == length), col("key"), n_pivots
    )
    return cover_tree.l2_normalize(
        _to_matrix(sample.select("vector").toArrow()["vector"])
    )


def _compute_cell_stats(
    assigned: DataFrame, n_pivots: int, threshold: float, block_rows: int
) -> tuple[np.ndarray, list[int]]:
    """Return each pivot's radius and the cells that need more than one block.

    The radius comes from the deepest level that covers most of the pivot's vectors, or is -1 if the pivot gets no cell.
    """
    depth = sum(
        (col("distance") <= radius).cast("int")
        for radius in cover_tree.compute_level_radii(threshold)
    )
    depth_stats = (
        assigned.filter(col("cell") >= 0)
        .groupBy("cell", depth.alias("depth"))
        .agg(count("*"), F.max("distance"))
    )
    depth_stats = depth_stats.toArrow().sort_by(
        [("cell", "ascending"), ("depth", "descending")]
    )
    cells, _, n_rows, distances = (column.to_numpy() for column in depth_stats.columns)
    radii = np.full(n_pivots, -1.0)
    sizes = np.bincount(cells, n_rows, minlength=n_pivots)
    for start, n_depths in zip(*find_runs(cells)):
        n_covered = np.cumsum(n_rows[start : start + n_depths])
        if n_covered[-1] >= LEAST_FILL * block_rows:
            radii[cells[start]] = distances[
                start + np.searchsorted(n_covered, COVERED_SHARE * n_covered[-1])
            ]
    return radii, np.flatnonzero(sizes > block_rows).tolist()


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_rows: int
) -> Iterator[pa.Table]:
    """Split rows sorted by cell into single-cell blocks of at most ``block_rows`` rows."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.Table.from_batches([*pending, batch])
        cells = (
            rows.slice(start, size)
            for start, size in zip(*find_runs(rows["cell"].to_numpy()))
        )
        *complete_blocks, last_block = (
            cell.slice(start, block_rows)
            for cell in cells
            for start in range(0, len(cell), block_rows)
        )
        yield from complete_blocks
        pending = last_block.to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


@dataclass(frozen=True)
class _CellIndex:
    """Top-level index over the blocks, holding the pivot and radius of each cell."""

    pivots: np.ndarray
    radii: np.ndarray
    threshold: float

    def final_cell(self) -> Column:
        radii = from_json(lit(str(self.radii.tolist())), "array<double>")
        return when(col("distance") > get(radii, "cell"), OUTLIERS).otherwise(
            col("cell")
        )

    def targets(self, points: np.ndarray, cell: int) -> pa.Array:
        """Return the cells that may contain a match for each point of ``cell``."""
        if cell < 0:
            return to_list_array(
                np.ones(len(points), np.int64), np.full(len(points), cell, np.int32)
            )
        sq_distances = np.maximum(2 - 2 * points @ self.pivots.T, 0)
        max_distance = cover_tree.cosine_to_distance(self.threshold)
        # A match is no farther from its own pivot than from the query point's nearest pivot.
        radius_bounds = np.minimum(
            self.radii,
            np.sqrt(
                sq_distances.min(axis=1, keepdims=True) + cover_tree.ROUNDING_TOLERANCE
            )
            + max_distance,
        )
        in_range = (
            sq_distances
            <= (radius_bounds + max_distance) ** 2 + cover_tree.ROUNDING_TOLERANCE
        ) & (self.radii >= 0)
        in_range = np.column_stack([in_range, np.ones(len(points), bool)])
        cells = np.append(np.arange(len(self.pivots)), OUTLIERS).astype(np.int32)
        return to_list_array(in_range.sum(axis=1), cells[np.nonzero(in_range)[1]])

    def grow_trees(
        self, block_rows: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Build a cover tree per block and yield its rows with the ``TREE`` columns. Only the root has a ``centre``."""
        for block_id, block in enumerate(
            _iter_blocks(batches, block_rows), TaskContext.get().partitionId() << 32
        ):
            points = cover_tree.l2_normalize(_to_matrix(block["vector"]))
            order, levels = cover_tree.build_tree_layout(
                points, cover_tree.compute_level_radii(self.threshold)
            )
            points, block = points[order], block.take(order)
            tree_columns = {
                "block": np.full(len(block), block_id),
                "place": np.arange(len(block)),
                "level": levels,
                "targets": self.targets(points, block["cell"][0].as_py()),
                "radius": np.full(
                    len(block), np.linalg.norm(points - points[0], axis=1).max()
                ),
                "centre": to_list_array((levels == 0) * points.shape[1], points[0]),
            }
            yield from pa.table(
                {name: block[name] for name in CARRIED} | tree_columns
            ).to_batches()


def _build_trees(
    vectors: DataFrame, threshold: float, block_rows: int, store: Materializer
) -> DataFrame:
    pivots = _sample_pivots(vectors, block_rows)
    assignment = apply_in_chunks(
        partial(_place, pivots=pivots), PLACE, col("vector"), size=1 << 18
    )
    assigned = store(with_struct_fields(vectors, assignment))
    radii, oversized_cells = _compute_cell_stats(
        assigned, len(pivots), threshold, block_rows
    )
    cell_index = _CellIndex(pivots, radii, threshold)
    cell = col("cell")
    sort_columns = ["path", *DIGEST_COLUMNS]
    # Partition boundaries split blocks, so use few partitions and never split a cell that fits in one block.
    n_tasks = min(
        get_shuffle_partitions(vectors.sparkSession), assigned.count() // block_rows + 1
    )
    range_keys = (
        when((cell < 0) | cell.isin(OUTLIERS, *oversized_cells), col(name))
        for name in sort_columns
    )
    partitioned = assigned.withColumn(
        "cell", cell_index.final_cell()
    ).repartitionByRange(n_tasks, cell, *range_keys)
    ordered = partitioned.sortWithinPartitions(cell, *sort_columns).select(*CARRIED)
    schema = StructType([*ordered.schema, *StructType.fromDDL(TREE)])
    return store(ordered.mapInArrow(partial(cell_index.grow_trees, block_rows), schema))


def _meetings(trees: DataFrame, threshold: float, store: Materializer) -> DataFrame:
    """Return candidate block pairs in both directions as ``(block, target, other)``; ``target`` is the other's cell."""
    roots = trees.filter(col("place") == 0).select("block", "cell", "centre", "radius")
    block_targets = trees.select("block", explode("targets").alias("target")).distinct()
    left = store(
        block_targets.join(roots.hint("merge"), "block").select(
            "block", "cell", "target", "centre", "radius"
        )
    )
    right = left.toDF("other", "target", "cell", "other_centre", "other_radius")
    cosine = aggregate(
        zip_with("centre", "other_centre", lambda x, y: x * y),
        lit(0.0),
        lambda acc, x: acc + x,
    )
    max_distance = (
        col("radius") + col("other_radius") + cover_tree.cosine_to_distance(threshold)
    )
    candidates = join_skewed(left, right, ["cell", "target"], spread_by=["block"])
    return store(
        candidates.filter(
            2 - 2 * cosine
            <= max_distance * max_distance + cover_tree.ROUNDING_TOLERANCE
        ).select("block", "target", "other")
    )


def _link_trees(rows: pa.Table, threshold: float) -> pa.Table:
    """Find links within one block, or between the candidate rows of two blocks, by dual-tree traversal."""
    rows = rows.sort_by([("block", "ascending"), ("place", "ascending")])
    vectors = _to_matrix(rows["vector"])
    blocks, levels, copies, low, high = (
        rows[name].to_numpy() for name in ("block", "level", "copies", "low", "high")
    )
    right_offset = np.searchsorted(blocks, high[0])
    # Radii are recomputed from the received points, so any subset of a tree is a valid tree once it has a root.
    levels = np.where(is_run_start(blocks), 0, levels)
    copy_offsets = counts_to_offsets(copies)
    roots = np.arange(len(rows))
    # Difference arrays, so that a node's whole range of points is updated in constant time.
    link_deltas, merge_deltas = np.zeros((2, len(rows) + 1), np.int64)
    if (blocks[0], blocks[-1]) == (low[0], high[0]):
        n_levels = len(cover_tree.compute_level_radii(threshold)) + 2
        right = CoverTree(vectors[right_offset:], levels[right_offset:], n_levels)
        left = (
            CoverTree(vectors[:right_offset], levels[:right_offset], n_levels)
            if right_offset
            else right
        )
        for left_nodes, right_nodes in cover_tree.find_similar_node_pairs(
            left, right, threshold
        ):
            a = (left_nodes.starts, left_nodes.ends)
            b = (right_nodes.starts + right_offset, right_nodes.ends + right_offset)
            for (start, end), (other_start, other_end), should_count in (
                (a, b, True),
                (b, a, a[0] != b[0]),
            ):
                n_matches = (
                    copy_offsets[other_end] - copy_offsets[other_start]
                ) * should_count
                np.add.at(link_deltas, start, n_matches)
                np.add.at(link_deltas, end, -n_matches)
                np.add.at(merge_deltas, start + 1, 1)
                np.add.at(merge_deltas, end, -1)
            union_components(roots, a[0], b[0])
    merge_indices = np.flatnonzero(np.cumsum(merge_deltas))
    union_components(roots, merge_indices - 1, merge_indices)
    n_links = np.cumsum(link_deltas)[:-1] - copies * (low == high)
    linked = np.flatnonzero(n_links)
    nodes = rows["node"]
    return pa.table(
        {
            "node": nodes.take(linked),
            "root": nodes.take(roots[linked]),
            "n_links": n_links[linked],
        }
    )


def _links(
    vectors: DataFrame, threshold: float, block_rows: int, store: Materializer
) -> DataFrame:
    trees = _build_trees(vectors, threshold, block_rows, store)
    # This stage is CPU-bound, so small partitions must not be coalesced.
    n_tasks = get_shuffle_partitions(vectors.sparkSession)
    exploded = trees.withColumn("target", explode("targets"))
    candidate_rows = join_sized(
        exploded, _meetings(trees, threshold, store), ["block", "target"]
    ).select(
        *("node", "copies", "vector", "block", "place", "level"),
        least("block", "other").alias("low"),
        greatest("block", "other").alias("high"),
    )
    node_type = vectors.schema["node"].dataType.simpleString()
    by_pair = candidate_rows.repartition(n_tasks, "low", "high").groupBy("low", "high")
    return by_pair.applyInArrow(
        lambda rows: _link_trees(rows, threshold),
        f"node {node_type}, root {node_type}, n_links long",
    )


def find_embedding_duplicates(
    embeddings: DataFrame,
    *,
    id_column: str = "vec_id",
    vector: str = "embedding",
    threshold: float = 0.9,
    block_rows: int = 4096,
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least ``threshold`` and group them into components.

    A vector that is null, empty, all zeros or contains a null or non-finite element has no links, even to its exact
    duplicates. Vectors of different lengths are never linked.

    Returns one row per input row, including duplicate rows: the id, ``n_links`` (the number of other rows linked
    directly), ``component_id`` (the smallest id in the connected component; null only if all its ids are null) and
    ``kept`` (whether the id is the component id). ``block_rows``, the maximum vectors per tree, only affects task size.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("The threshold is a cosine, from -1 to 1.")
    rows = embeddings.select(
        row_key(id_column, vector).alias("row"),
        when(_is_valid_vector(col(vector)), xxhash64(vector)).alias("key"),
        xxhash64(F.size(vector), vector).alias("check"),
        col(vector).alias("vector"),
    )
    with steps(embeddings.sparkSession) as store:
        rows = store(rows)
        vectors = store(deduplicate_by_digest(rows, "vector"))
        links = store(_links(vectors, threshold, block_rows, store))
        components = assign_components(
            rows.select("row", *DIGEST_COLUMNS), vectors, links, store
        )
    is_representative = coalesce(col("row.id") == col("component_id"), "kept")
    return components.select(
        col("row.id").alias(id_column),
        "n_links",
        "component_id",
        is_representative.alias("kept"),
    )
