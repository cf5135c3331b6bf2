import math

import numpy as np
import pytest

from quorate.llm import cover_tree, embedding_dedup
from quorate.llm.embedding_dedup import find_embedding_duplicates
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpora import make_documents_df, brute_force_components

SCHEMA = "vec_id long, embedding array<double>"


def generate_clustered_vectors(np_rng, n, dimensions):
    centres = np_rng.normal(size=(12, dimensions))[np_rng.integers(12, size=n)]
    return centres + np_rng.normal(size=(n, dimensions)) * np_rng.choice(
        [0.001, 0.1, 0.3, 1], size=(n, 1)
    )


def build_cover_tree(vectors, threshold):
    radii = cover_tree.compute_level_radii(threshold)
    order, levels = cover_tree.build_tree_layout(
        cover_tree.l2_normalize(vectors), radii
    )
    return cover_tree.CoverTree(vectors[order], levels, len(radii) + 2)


def test_levels_satisfy_nesting_and_covering_invariants():
    tree = build_cover_tree(
        generate_clustered_vectors(np.random.default_rng(0), 500, 5), 0.9
    )
    radii = cover_tree.compute_level_radii(0.9)
    assert np.allclose(np.diff(np.log2(radii)), -1)
    for parent_level, level, radius in zip(tree.levels, tree.levels[1:], [*radii, 0]):
        assert set(parent_level.starts) <= set(level.starts)
        assert level.radii.max() <= radius + 1e-9


@pytest.mark.parametrize(
    ("dimensions", "threshold"), [(2, 0.9), (5, 0.99), (5, 0.3), (64, 0.9), (3, -0.5)]
)
def test_traversal_covers_each_similar_pair_exactly_once(dimensions, threshold):
    vectors = generate_clustered_vectors(
        np.random.default_rng(dimensions), 700, dimensions
    )
    tree_a = build_cover_tree(vectors[:400], threshold)
    tree_b = build_cover_tree(vectors[400:], threshold)
    for left, right in ((tree_a, tree_b), (tree_a, tree_a)):
        pair_counts = np.zeros((len(left.points), len(right.points)), int)
        for left_nodes, right_nodes in cover_tree.find_similar_node_pairs(
            left, right, threshold
        ):
            for a, a_end, b, b_end in zip(
                left_nodes.starts, left_nodes.ends, right_nodes.starts, right_nodes.ends
            ):
                pair_counts[a:a_end, b:b_end] += 1
        select_pairs = np.triu if left is right else np.asarray
        assert np.array_equal(
            select_pairs(pair_counts),
            select_pairs(left.points @ right.points.T >= threshold),
        )


def test_components_match_brute_force(spark, no_broadcast):
    vectors = generate_clustered_vectors(np.random.default_rng(3), 150, 6).tolist()
    vectors += [vectors[0]] * 70 + [[2 * x for x in vectors[1]]]
    # Vectors of other dimensions, with cosine similarity at and just below 0.9; then vectors that can't be normalized.
    vectors += [
        [1.0, 0.0, 0.0, 0.0],
        [9.0, 3.0, 3.0, 1.0],
        [9.0, -3.0, -3.0, -1.000001],
        [1.0],
        [3.0],
    ]
    vectors += [
        None,
        [],
        [0.0] * 6,
        [1.0, None] * 3,
        [1.0, math.nan] * 3,
        [1.0, math.inf] * 3,
    ] * 2
    rows = list(zip(range(len(vectors), 0, -1), vectors))
    rows += [rows[5], (None, vectors[7])]

    def are_similar(a, b):
        x, y = (np.array(rows[n][1] or [0], float) for n in (a, b))
        with np.errstate(invalid="ignore"):
            return (
                len(x) == len(y)
                and x @ y / (np.linalg.norm(x) * np.linalg.norm(y)) >= 0.9
            )

    components = brute_force_components([vec_id for vec_id, _ in rows], are_similar)
    expected = [
        (vec_id, n_links, min_id, vec_id == min_id)
        for (vec_id, _), (min_id, n_links) in zip(rows, components)
    ]
    assert collect_sorted(
        find_embedding_duplicates(make_documents_df(spark, rows, SCHEMA), block_rows=16)
    ) == sort_rows(expected)


def assert_groups_are_exact(spark, vectors, threshold, block_rows):
    adjacency = (
        cover_tree.l2_normalize(vectors) @ cover_tree.l2_normalize(vectors).T
        >= threshold
    )
    components = brute_force_components(list(range(len(vectors))), adjacency.item)
    embeddings_df = make_documents_df(spark, list(enumerate(vectors.tolist())), SCHEMA)
    result_df = find_embedding_duplicates(
        embeddings_df, threshold=threshold, block_rows=block_rows
    )
    assert collect_sorted(result_df, "vec_id", "component_id", "n_links") == sort_rows(
        [(n, *c) for n, c in enumerate(components)]
    )


def test_outliers_do_not_prevent_pruning_distant_block_pairs(spark, monkeypatch):
    np_rng = np.random.default_rng(5)
    block_pairs = []
    plan_block_pairs = embedding_dedup._meetings
    vectors = (
        np.repeat(np_rng.normal(size=(12, 32)), 100, axis=0)
        + np_rng.normal(size=(1200, 32)) * 0.05
    )
    vectors[::100] = np_rng.normal(size=(12, 32))

    def record_block_pairs(*args):
        block_pairs_df = plan_block_pairs(*args)
        block_pairs.extend(collect_sorted(block_pairs_df, "block", "other"))
        return block_pairs_df

    monkeypatch.setattr(embedding_dedup, "_meetings", record_block_pairs)
    assert_groups_are_exact(spark, vectors, 0.9, block_rows=32)
    # With 12 clusters, 1/12 of all block pairs are intra-cluster.
    assert len(block_pairs) < len({block for block, _ in block_pairs}) ** 2 / 8


@pytest.mark.parametrize(
    ("dimensions", "threshold"), [(2, 0.9999), (3, 0.99), (4, -0.2)]
)
def test_preserves_cross_cell_and_outlier_edges(spark, dimensions, threshold):
    assert_groups_are_exact(
        spark,
        generate_clustered_vectors(np.random.default_rng(1), 400, dimensions),
        threshold,
        block_rows=40,
    )


def test_l2_normalize_handles_extreme_magnitudes():
    assert np.allclose(
        cover_tree.l2_normalize(np.array([[3e300, 4e300], [3e-300, 4e-300]])),
        [0.6, 0.8],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(make_documents_df(spark, [], SCHEMA)).count() == 0
