"""PCA and k-means on Gram matrices, using only the inner products between vectors.

A member's vector has an entry for every roll call and grows without bound, while the number of inner products
is bounded by the number of member pairs. The input is a graph DataFrame (see ``graphs``) with one node
per vector and one edge in each direction per nonzero inner product.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    max_by,
    min_by,
    signum,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from quorate.operators.graphs import (
    NODE_KEY,
    TASK_ROWS,
    Graph,
    send_messages,
    run_graph_algorithm,
    with_graph_totals,
)
from quorate.operators.skew import join_sized
from quorate.session import StoreStep

KRYLOV_SIZE = 64
# Convergence threshold for both solvers: the residual norm relative to the norm of the matrix-vector product.
RESIDUAL_TOLERANCE = 1e-6


def _mean_center(vector: np.ndarray) -> np.ndarray:
    return vector - vector.mean()


def _lanczos_pass(gram: Graph, start: np.ndarray) -> tuple[np.ndarray, float, float]:
    """Return the maximum-variance direction in the Krylov subspace of ``start``, its variance and its residual norm."""
    basis = np.empty((0, gram.size))
    products = np.empty((0, gram.size))
    next_vector = start
    initial_norm = np.linalg.norm(start)
    while (
        len(basis) < KRYLOV_SIZE and np.linalg.norm(next_vector) > 1e-10 * initial_norm
    ):
        basis = np.vstack([basis, next_vector / np.linalg.norm(next_vector)])
        products = np.vstack(
            [products, _mean_center(gram.propagate(_mean_center(basis[-1])))]
        )
        next_vector = products[-1]
        initial_norm = np.linalg.norm(products[-1])
        for _ in range(2):
            next_vector = next_vector - basis.T @ (basis @ next_vector)
    eigenvalues, eigenvectors = np.linalg.eigh(basis @ products.T)
    direction = eigenvectors[:, -1] @ basis
    product = eigenvectors[:, -1] @ products
    return (
        direction,
        eigenvalues[-1],
        np.linalg.norm(product - eigenvalues[-1] * direction),
    )


def _principal_direction_local(gram: Graph) -> dict:
    total_variance = gram.value[gram.a == gram.b].sum() - gram.value.sum() / gram.size
    if total_variance <= 0:
        return {"position": np.zeros(gram.size), "explained": np.zeros(gram.size)}
    direction, variance, residual = _lanczos_pass(
        gram, _mean_center(np.random.default_rng(0).normal(size=gram.size))
    )
    while residual > RESIDUAL_TOLERANCE * np.hypot(variance, residual):
        direction, variance, residual = _lanczos_pass(gram, direction)
    direction *= np.sign(direction[np.abs(direction).argmax()])
    return {
        "position": direction,
        "explained": np.full(gram.size, min(variance / total_variance, 1.0)),
    }


def _principal_direction_distributed(
    nodes: DataFrame, edges: DataFrame, store: StoreStep
) -> DataFrame:
    """Compute the first principal component by power iteration."""
    x = col("x")
    y = col("y")
    value = col("value")
    state = nodes.select(
        *NODE_KEY, lit(0.0).alias("x"), (F.hash("node") / 2**31).alias("y")
    )
    moments = [
        count("*").alias("size"),
        avg(y).alias("mean"),
        (var_pop(y) * count("*")).alias("squared_length"),
        F.sum(x * y).alias("variance"),
        signum(max_by(x, F.abs(x))).alias("sign"),
    ]
    not_converged = (
        col("squared_length") * (1 - RESIDUAL_TOLERANCE**2)
        > col("variance") ** 2 + 1e-18
    )
    while (
        not (state := with_graph_totals(state, store, *moments))
        .filter(not_converged)
        .isEmpty()
    ):
        normalized = coalesce(
            try_divide(y - col("mean"), sqrt("squared_length")), lit(0.0)
        )
        direction = state.select(*NODE_KEY, normalized.alias("x"))
        products = (
            send_messages(direction, edges)
            .groupBy(*NODE_KEY)
            .agg(F.sum(x * value).alias("y"))
        )
        state = store(
            join_sized(direction, products, NODE_KEY, "left").fillna({"y": 0.0})
        )
    sums = edges.groupBy("graph").agg(
        F.sum(when(col("a") == col("b"), value)).alias("trace"),
        F.sum(value).alias("everything"),
    )
    total_variance = col("trace") - col("everything") / col("size")
    return join_sized(state, store(sums), ["graph"], "left").select(
        *NODE_KEY,
        when(total_variance > 0, x * col("sign")).otherwise(0.0).alias("position"),
        when(total_variance > 0, col("variance") / total_variance)
        .otherwise(0.0)
        .alias("explained"),
    )


def principal_direction(grams: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Return each vector's ``position`` on the first principal component and the ``explained`` variance ratio.

    The vectors are mean-centered. Each graph's positions have unit norm, and the largest in magnitude is
    positive. If all of a graph's vectors are equal, both columns are 0.
    """
    return run_graph_algorithm(
        grams,
        _principal_direction_local,
        _principal_direction_distributed,
        "position double, explained double",
        task_rows,
    )


def _squared_distance(squared_norm, dot_sum, size, gram_sum):
    """Return a vector's squared distance to a centroid. The numerator is an integer, so ties and zeros are exact.

    ``dot_sum`` sums the vector's inner products with the cluster's members; ``gram_sum`` sums those among the members.
    """
    return (squared_norm * size * size - 2 * dot_sum * size + gram_sum) / (size * size)


def _k_means_local(gram: Graph, k: int) -> dict:
    node_idx = np.arange(gram.size)
    squared_norm = np.bincount(gram.a, gram.value * (gram.a == gram.b), gram.size)
    labels = np.where(node_idx == squared_norm.argmax(), 0, k)
    while True:
        distances = np.full((gram.size, k + 1), np.inf)
        for cluster_id in np.unique(labels[labels < k]):
            is_member = labels == cluster_id
            dot_sum = gram.propagate(is_member)
            distances[:, cluster_id] = _squared_distance(
                squared_norm, dot_sum, is_member.sum(), dot_sum[is_member].sum()
            )
        current_dist = distances[node_idx, labels]
        min_dist = distances.min(axis=1)
        empty_clusters = np.setdiff1d(range(k), labels)
        if len(empty_clusters) and min_dist.max() > 0:
            labels[min_dist.argmax()] = empty_clusters[0]
        elif (min_dist < current_dist).any():
            labels = np.where(min_dist < current_dist, distances.argmin(axis=1), labels)
        else:
            _, first_idx, inverse_idx = np.unique(
                labels, return_index=True, return_inverse=True
            )
            return {
                "cluster": gram.names.take(first_idx[inverse_idx]),
                "distance": current_dist,
            }


def _with_centroid_distances(
    state: DataFrame, edges: DataFrame, store: StoreStep, k: int
) -> DataFrame:
    """Add squared ``distances`` to each centroid, using infinity for empty clusters and for index k (unassigned)."""
    memberships = [col("number") == i for i in range(k)]
    dot_sum_aggs = array(
        *(
            F.sum(when(is_member, col("value")).otherwise(0.0))
            for is_member in memberships
        )
    )
    dot_sums = (
        send_messages(state.select(*NODE_KEY, "number"), edges)
        .groupBy(*NODE_KEY)
        .agg(dot_sum_aggs.alias("pulls"))
    )
    joined = join_sized(state, dot_sums, NODE_KEY, "left").withColumn(
        "pulls", coalesce("pulls", lit([0.0] * k))
    )
    sizes = array(*(count_if(is_member) for is_member in memberships))
    gram_sums = array(
        *(
            F.sum(when(is_member, get("pulls", i)))
            for i, is_member in enumerate(memberships)
        )
    )
    cluster_stats = [
        [get(name, i) for name in ("pulls", "sizes", "masses")] for i in range(k + 1)
    ]
    distances = (
        when(
            size > 0, _squared_distance(col("norm"), dot_sum, size, gram_sum)
        ).otherwise(float("inf"))
        for dot_sum, size, gram_sum in cluster_stats
    )
    with_totals = with_graph_totals(
        store(joined), store, sizes.alias("sizes"), gram_sums.alias("masses")
    )
    return store(
        with_totals.select(
            *state.columns, "sizes", array(*distances).alias("distances")
        )
    )


def _k_means_distributed(
    nodes: DataFrame, edges: DataFrame, store: StoreStep, k: int
) -> DataFrame:
    squared_norms = (
        edges.filter(col("a") == col("b"))
        .select("graph", "a", "value")
        .toDF(*NODE_KEY, "norm")
    )
    state = join_sized(nodes.select(*NODE_KEY), squared_norms, NODE_KEY, "left").fillna(
        {"norm": 0.0}
    )
    is_seed = col("node") == col("seed")
    state = with_graph_totals(
        state, store, min_by("node", struct(-col("norm"), "node")).alias("seed")
    ).select(*NODE_KEY, "norm", when(is_seed, 0).otherwise(k).alias("number"))
    current_dist = get("distances", col("number"))
    min_dist = array_min("distances")
    empty_cluster = array_position("sizes", 0) - 1
    needs_seed = (empty_cluster >= 0) & (col("farthest") > 0)
    while True:
        with_distances = with_graph_totals(
            _with_centroid_distances(state, edges, store, k),
            store,
            F.max(min_dist).alias("farthest"),
            min_by("node", struct(-min_dist, "node")).alias("seed"),
        )
        if with_distances.filter(needs_seed | (min_dist < current_dist)).isEmpty():
            labeled = with_graph_totals(
                with_distances,
                store,
                F.min("node").alias("cluster"),
                by=("graph", "number"),
            )
            return labeled.select(*NODE_KEY, "cluster", current_dist.alias("distance"))
        cluster_id = (
            when(needs_seed & is_seed, empty_cluster)
            .when(
                ~needs_seed & (min_dist < current_dist),
                array_position("distances", min_dist) - 1,
            )
            .otherwise(col("number"))
        )
        state = with_distances.select(
            *NODE_KEY, "norm", cluster_id.cast("int").alias("number")
        )


def k_means(grams: DataFrame, k: int, task_rows: int = TASK_ROWS) -> DataFrame:
    """Return each vector's ``cluster``, labeled by its smallest node ID, and squared ``distance`` to the centroid.

    The vector with the largest norm seeds the first cluster. While a cluster is empty, the vector farthest from all
    centroids seeds it; otherwise vectors are reassigned to strictly closer centroids until convergence. The
    algorithm is deterministic, and a graph has fewer than k clusters only if it has fewer than k distinct vectors.
    """
    local_fn = partial(_k_means_local, k=k)
    distributed_fn = partial(_k_means_distributed, k=k)
    return run_graph_algorithm(
        grams, local_fn, distributed_fn, "cluster string, distance double", task_rows
    )
