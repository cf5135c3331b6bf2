import re

import numpy as np
import pytest

from quorate.llm import jaccard_join as joins
from quorate.llm.arrays import mix64, counts_to_offsets
from quorate.llm.components import connected_components
from quorate.llm.frames import steps
from quorate.llm.signature_tree import SignatureForest, TokenSets
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpora import (
    collect_with_extras,
    make_documents_df,
    apply_random_edits,
    brute_force_components,
    get_physical_plan,
    generate_text,
    with_edge_case_rows,
)


def get_shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))} - {()}


def brute_force_join(rows):
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [get_shingles(text) for _, text in rows]

    def are_similar(a, b):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    return [
        (i, len(shingles), *component)
        for i, shingles, component in zip(
            ids, shingle_sets, brute_force_components(ids, are_similar)
        )
    ]


def test_join_matches_brute_force_with_small_tasks_and_blocks(
    spark, rng, monkeypatch, no_broadcast
):
    monkeypatch.setattr(joins, "POSTINGS_PER_TASK", 20_000)
    monkeypatch.setattr(joins, "COMMON_HOLDERS", 10)
    base_text = generate_text(rng, 120)
    passage = generate_text(rng, 70)
    numbered_words = [f"w{n}" for n in range(100)]
    texts = [apply_random_edits(rng, base_text, rng.randint(0, 4)) for _ in range(70)]
    texts += [f"{passage} {generate_text(rng, rng.randint(1, 25))}" for _ in range(30)]
    texts += [
        apply_random_edits(rng, text, n)
        for text in (generate_text(rng, size) for size in (9, 40, 300))
        for n in (0, 1, 1, 5, 9)
    ]
    # Jaccard 12/16 is exactly at the threshold and 12/17 is below it; sliding windows connect only transitively.
    texts += [
        " ".join(f"{prefix}{n}" for n in range(size))
        for prefix, size in zip("aabb", (16, 20, 16, 21))
    ]
    texts += [" ".join(numbered_words[start : start + 50]) for start in range(0, 50, 5)]
    texts += [
        "Two words",
        "two\tWORDS ",
        "two words more",
        "É b",
        "é b",
        "z z z z z",
        "z z z z z z z",
    ]
    rng.shuffle(texts)
    rows = with_edge_case_rows(texts)
    joined_df = joins.jaccard_join(make_documents_df(spark, rows), block_weight=8_000)
    assert collect_sorted(joined_df) == sort_rows(brute_force_join(rows))
    components_df = joins.jaccard_join(
        make_documents_df(spark, rows), block_weight=2_000, count_links=False
    )
    assert collect_sorted(components_df) == sort_rows(
        row[:-1] for row in brute_force_join(rows)
    )


def test_prunes_near_duplicate_block_comparisons_without_missing_bridge_edges(
    spark, rng, monkeypatch
):
    comparison_counts = []
    original_links = joins._links
    monkeypatch.setattr(
        joins,
        "_links",
        lambda df, *args: comparison_counts.append(df.count())
        or original_links(df, *args),
    )
    base_text = " ".join(f"w{n}" for n in range(104))
    texts = [f"{base_text} own{n} end{n}" for n in range(600)]
    # With 33 unique shingles each, these variants match only the base text, whichever block it is in.
    texts += [
        base_text,
        *(base_text + "".join(f" tail{n}x{k}" for k in range(33)) for n in range(5)),
    ]
    rows = list(enumerate(texts))
    components_df = joins.jaccard_join(
        make_documents_df(spark, rows), block_weight=7_000, count_links=False
    )
    assert collect_sorted(components_df, "doc_id", "component_id") == sort_rows(
        (n, 0) for n, _ in rows
    )
    assert comparison_counts[1] > 0 and sum(comparison_counts) < 5 * len(rows)


def test_deduplication_keeps_one_row_per_component(spark, rng, no_broadcast):
    text_a = generate_text(rng, 200)
    text_b = generate_text(rng, 200)
    rows = [
        (5, text_a),
        (3, text_a + " more"),
        (3, text_a + " more"),
        (None, text_a),
        (8, text_b),
        (8, text_b + " more"),
    ]
    rows += [(9, None), (10, None), (11, ""), (None, "no id")]
    deduplicated_df = joins.drop_near_duplicates(make_documents_df(spark, rows))
    assert get_physical_plan(deduplicated_df).count("Exchange") == 2
    actual = collect_with_extras(deduplicated_df, "doc_id")
    assert sort_rows(actual) == sort_rows([(3,), (8,), (9,), (10,), (11,), (None,)])


def test_empty_input_returns_no_rows(no_documents):
    assert joins.jaccard_join(no_documents).count() == 0


def test_signature_forest_prunes_disjoint_sets_and_keeps_similar_pairs():
    np_rng = np.random.default_rng(1)
    sets = [
        np.arange(1000 * (n // 2), 1000 * (n // 2) + 100 + 10 * (n % 2))
        for n in np_rng.permutation(200)
    ]
    sizes = np.array([len(tokens) for tokens in sets])
    tokens = TokenSets(
        counts_to_offsets(sizes), mix64(np.concatenate(sets).astype(np.uint64))
    )
    root = np.zeros(1, np.int64)
    candidates = SignatureForest(tokens, sizes, np.array([200])).candidates(
        root, root, 75
    )
    pairs = {(a, b) for left, right in candidates for a, b in zip(left, right)}
    assert pairs == {
        (a, b) for b in range(200) for a in range(b) if sets[a][0] == sets[b][0]
    }


def test_connected_components_of_path_and_star_graphs_spanning_tasks(
    spark, rng, monkeypatch
):
    monkeypatch.setattr("quorate.llm.components.LINKS_PER_TASK", 60)
    path_nodes = rng.sample(range(12), 12)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((500, n) for n in range(100, 300)),
        (7, 7),
    ]
    edges_df = spark.createDataFrame(
        [((a,), (b,)) for a, b in edges], "node struct<id: long>, root struct<id: long>"
    )
    with steps(spark) as store:
        roots = collect_sorted(
            connected_components(edges_df, store), "node.id", "root.id"
        )
    assert roots == sort_rows(
        [*((n, 0) for n in range(1, 12)), *((n, 100) for n in [*range(101, 300), 500])]
    )


def test_rejects_invalid_similarity_threshold(no_documents):
    with pytest.raises(ValueError, match="percentage"):
        joins.jaccard_join(no_documents, percent=0)
