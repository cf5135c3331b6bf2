"""Exact Jaccard similarity join of documents on their word shingle sets, using signature trees.

1. Count every shingle across the corpus. A shingle that occurs in only one set cannot contribute to any overlap, so
   sets are reduced to their shared shingles, and sets with too few of those are pruned.
2. Rank shared shingles rarest first. Two sets can only be linked if their rank prefixes overlap, so each rank
   defines a bucket of candidate sets. Large buckets are split into blocks of bounded size.
3. Each task builds a signature tree per block, traverses pairs of trees, and verifies the candidate pairs exactly.
   It emits a link count and one spanning link per set, never the pairs themselves.

Counting links requires comparing all block pairs in a bucket. When only the connected components are needed, sets
that are already connected can be skipped, so the cost of a near-duplicate cluster is linear in its size.

Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes. Texts are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from quorate.llm.arrays import (
    combine_hashes,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    find_runs,
    pack_binary_array,
    is_run_start,
    to_struct_array,
    union_components,
    unpack_binary_array,
)
from quorate.llm.components import (
    DIGEST_COLUMNS,
    connected_components,
    deduplicate_by_digest,
    assign_components,
)
from quorate.llm.frames import (
    Materializer,
    apply_in_chunks,
    chunks,
    in_tasks,
    null_to_empty,
    row_key,
    steps,
    with_struct_fields,
)
from quorate.llm.signature_tree import SignatureForest, TokenSets
from quorate.llm.words import NOT_SPACE, TokenizedTexts
from quorate.operators.skew import join_sized, join_skewed, with_group_totals
from quorate.session import unique_column_name

POSTINGS_PER_TASK = 2_000_000
# Postings are larger than the texts, so shingles are counted in parts, with one part's postings on disk at a time.
PARTS = 2
# A hot shingle needs both a minimum set count and a minimum share of all postings, which caps how many there are.
COMMON_HOLDERS = 200
MOST_COMMON_SHINGLES = 4_000_000
COMMON_IN_CHUNK = 3
# Fixed overhead added to each set's token count, so block weight bounds both the number of sets and their bytes.
SET_WEIGHT = 250
BLOCKS_PER_TASK = 4
FILTER_BITS = 22

Batches = Iterator[pa.RecordBatch]
JoinBlocks = Callable[[DataFrame], DataFrame]


class _Shingles:
    """The distinct shingle hashes of each text in one flat array, plus a digest of each set."""

    def __init__(self, texts: pa.Array, width: int):
        words = TokenizedTexts(texts, NOT_SPACE, fold_ascii=True)
        # Pad each text so that a short text still yields one shingle and no shingle crosses a text boundary.
        starts = words.row_offsets[:-1] + (width - 1) * np.arange(len(texts))
        padded = np.zeros(len(words) + (width - 1) * len(texts), np.uint64)
        padded[concat_ranges(starts, words.counts)] = words.hashes()
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        hashes = combine_hashes(
            *(padded[n : len(padded) - width + 1 + n] for n in range(width))
        )[concat_ranges(starts, counts)]
        offsets = counts_to_offsets(counts)
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        is_new = is_run_start(hashes)
        is_new[offsets[:-1][counts > 0]] = True
        self.hashes = hashes[is_new]
        offsets = counts_to_offsets(is_new)[offsets]
        self.sizes = np.diff(offsets)
        self.keys, self.checks = np.zeros((2, len(texts)), np.uint64)
        self.keys[counts > 0] = np.add.reduceat(self.hashes, offsets[:-1][counts > 0])
        self.checks[counts > 0] = np.bitwise_xor.reduceat(
            self.hashes, offsets[:-1][counts > 0]
        )


def _lookup_hashes(
    table: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up hashes in a sorted table and return the indices of the matches in ``hashes`` and in ``table``."""
    shift = np.uint64(64 - FILTER_BITS)
    prefilter = np.zeros(1 << FILTER_BITS, bool)
    prefilter[table >> shift] = True
    positions = np.flatnonzero(prefilter[(hashes >> shift).view(np.int64)])
    table_positions = np.searchsorted(table, hashes[positions], side="right") - 1
    found = table[table_positions] == hashes[positions]
    return positions[found], table_positions[found]


def _get_frequent_postings(
    shingles: np.ndarray, holders: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct postings of shingles in at least ``min_count`` sets, sorted by shingle and set key."""
    sorted_shingles = np.sort(shingles)
    shifted = sorted_shingles[min_count - 1 :]
    repeated = shifted[shifted == sorted_shingles[: len(shifted)]]
    positions, _ = _lookup_hashes(repeated[is_run_start(repeated)], shingles)
    positions = positions[np.lexsort((holders[positions], shingles[positions]))]
    positions = positions[is_run_start(shingles[positions], holders[positions])]
    _, counts = find_runs(shingles[positions])
    positions = positions[np.repeat(counts >= min_count, counts)]
    return shingles[positions], holders[positions]


def _rank_shingles(n_holders: np.ndarray, min_set_key: np.ndarray) -> np.ndarray:
    """Rank shingles by the magnitude of their frequency, then by the smallest key of a set that contains them.

    The shingles of a passage therefore share one rank, so sets containing it land in one bucket instead of hundreds.
    """
    magnitude = np.frexp(n_holders)[1].astype(np.uint64)
    return magnitude << np.uint64(56) | min_set_key >> np.uint64(8)


def _compute_shingle_stats(texts: pa.Array, width: int) -> pa.Array:
    """Compute each set's digest and size, and count the shingles that recur in this chunk.

    Each recurring shingle is reported once, on the set with the smallest key that contains it.
    """
    sets = _Shingles(texts, width)
    keys = sets.keys.view(np.int64)
    shingles, holders = _get_frequent_postings(
        sets.hashes, np.repeat(keys, sets.sizes), COMMON_IN_CHUNK
    )
    starts, counts = find_runs(shingles)
    key_order = np.argsort(keys)
    rows = key_order[np.searchsorted(keys[key_order], holders[starts])]
    order = np.argsort(rows)
    recurring = to_struct_array(
        shingle=shingles[starts][order].view(np.int64), n_holders=counts[order]
    )
    return to_struct_array(
        key=pa.array(keys, mask=sets.sizes == 0),
        check=sets.checks.view(np.int64),
        n_shingles=sets.sizes,
        recurring=to_list_array(np.bincount(rows, minlength=len(texts)), recurring),
    )


def _find_hot_shingles(
    shingle_stats: DataFrame, n_postings: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted shingles that have too many postings for a single task, along with their ranks."""
    hot_shingles = (
        shingle_stats.select("key", inline("recurring"))
        .groupBy("shingle")
        .agg(F.sum("n_holders").alias("n_holders"), F.min("key").alias("key"))
        .filter(
            col("n_holders") >= max(COMMON_HOLDERS, n_postings / MOST_COMMON_SHINGLES)
        )
        .toArrow()
    )
    shingles, n_holders, keys = (
        column.to_numpy().view(np.uint64) for column in hot_shingles.columns
    )
    order = np.argsort(shingles)
    return shingles[order], _rank_shingles(n_holders, keys)[order]


def _pack_by_task(
    partition_keys: np.ndarray, n_tasks: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Pack values into one row per destination task, which is far cheaper to shuffle than one row per value."""
    tasks = (partition_keys % np.uint64(n_tasks)).astype(np.min_scalar_type(n_tasks))
    order = np.argsort(tasks, kind="stable")
    starts, counts = find_runs(tasks[order])
    packed = {
        name: pack_binary_array(counts_to_offsets(counts), values[order])
        for name, values in columns.items()
    }
    return pa.record_batch({"task": tasks[order[starts]].astype(np.int32), **packed})


def _partition_postings(
    batches: Batches, width: int, common: np.ndarray, n_tasks: int, part: int
) -> Batches:
    """Partition one part's postings by shingle for counting. Hot shingles are salted across all tasks."""
    seen = set()
    for batch in batches:
        for rows in chunks(batch[0]):
            sets = _Shingles(batch[0][rows], width)
            is_first = np.zeros(len(sets.keys), bool)
            for row, key in enumerate(sets.keys.tolist()):
                is_first[row] = key not in seen
                seen.add(key)
            shingles = sets.hashes[np.repeat(is_first, sets.sizes)]
            holders = np.repeat(sets.keys, sets.sizes * is_first)
            in_part = (shingles >> np.uint64(32)) % PARTS == part
            shingles = shingles[in_part]
            holders = holders[in_part]
            partition_keys, (hot, _) = shingles.copy(), _lookup_hashes(common, shingles)
            partition_keys[hot] += holders[hot]
            yield _pack_by_task(
                partition_keys, n_tasks, shingles=shingles, holders=holders
            )


def _rank_shared_shingles(
    postings: pa.Table, common: np.ndarray, common_ranks: np.ndarray, n_tasks: int
) -> pa.RecordBatch:
    """Rank the shingles that occur in multiple sets and repartition their postings by set key."""
    shingles, holders = (
        unpack_binary_array(postings[name], np.uint64)[1]
        for name in ("shingles", "holders")
    )
    hot, _ = _lookup_hashes(common, shingles)
    shared, shared_holders = _get_frequent_postings(
        np.delete(shingles, hot), np.delete(holders, hot), 2
    )
    starts, counts = find_runs(shared)
    # Deduplicate the hot postings, since duplicate texts in different tasks each emit their own.
    shingles, holders = _get_frequent_postings(shingles[hot], holders[hot], 1)
    ranks = np.repeat(_rank_shingles(counts, shared_holders[starts]), counts)
    ranks = np.append(ranks, common_ranks[np.searchsorted(common, shingles)])
    shingles = np.append(shared, shingles)
    holders = np.append(shared_holders, holders)
    order = np.argsort(holders)
    return _pack_by_task(
        holders[order],
        n_tasks,
        shingles=shingles[order],
        holders=holders[order],
        ranks=ranks[order],
    )


def _assemble_shingle_sets(replies: pa.Table) -> pa.RecordBatch:
    """Build one row per set: its shared shingles, their sorted distinct ranks, and the shingle count before each rank."""
    shingles, holders, ranks = (
        unpack_binary_array(replies[name], np.int64)[1]
        for name in ("shingles", "holders", "ranks")
    )
    order = np.lexsort((ranks, holders))
    holders, ranks = holders[order], ranks[order]
    starts, counts = find_runs(holders)
    rank_starts, _ = find_runs(holders, ranks)
    _, n_ranks = find_runs(holders[rank_starts])
    columns = {
        "key": holders[starts],
        "n_shared": counts,
        "shingles": pack_binary_array(counts_to_offsets(counts), shingles[order]),
        "ranks": to_list_array(
            n_ranks,
            to_struct_array(
                rank=ranks[rank_starts],
                n_before=rank_starts - np.repeat(starts, n_ranks),
            ),
        ),
    }
    return pa.record_batch(columns)


def _find_shared_shingles(
    texts: DataFrame, shingle_stats: DataFrame, width: int, materialize: Materializer
) -> DataFrame:
    n_postings = shingle_stats.agg(F.sum("n_shingles")).first()[0] or 0
    n_tasks = n_postings // POSTINGS_PER_TASK + 1
    common, common_ranks = _find_hot_shingles(shingle_stats, n_postings)
    postings_schema = "task int, shingles binary, holders binary"
    n_count_tasks = math.ceil(n_tasks / PARTS)
    rank_shared = partial(
        _rank_shared_shingles, common=common, common_ranks=common_ranks, n_tasks=n_tasks
    )

    def rank_postings(part: int) -> DataFrame:
        postings = texts.mapInArrow(
            partial(
                _partition_postings,
                width=width,
                common=common,
                n_tasks=n_count_tasks,
                part=part,
            ),
            postings_schema,
        )
        return materialize(
            in_tasks(
                postings, n_count_tasks, rank_shared, f"{postings_schema}, ranks binary"
            )
        )

    ranked_postings = reduce(DataFrame.union, map(rank_postings, range(PARTS)))
    schema = "key long, n_shared long, shingles binary, ranks array<struct<rank: long, n_before: long>>"
    return in_tasks(ranked_postings, n_tasks, _assemble_shingle_sets, schema)


def _build_candidate_buckets(
    sets: DataFrame,
    shared: DataFrame,
    percent: int,
    block_weight: int,
    materialize: Materializer,
) -> DataFrame:
    """Return one row per set and ``rank`` bucket in which it may have a match, with that bucket's ``n_blocks``."""
    # Prefix filter: a set must share ``percent`` of its shingles with a match, which caps misses before the first hit.
    max_misses = col("n_shared") - ceil(col("n_shingles") * percent / 100)
    members = materialize(
        join_sized(sets, shared.drop("shingles"), ["key"])
        .filter(max_misses >= 0)
        .select(
            "*", inline(F.filter("ranks", lambda rank: rank["n_before"] <= max_misses))
        )
        .select(
            "key",
            "node",
            "copies",
            "n_shingles",
            "rank",
            (col("n_shared") + SET_WEIGHT).alias("weight"),
        )
    )
    return (
        with_group_totals(members, ["rank"], spread_by=["key"], total=(F.sum, "weight"))
        .filter(col("total") > col("weight"))
        .withColumn("n_blocks", ceil(col("total") / block_weight))
        .drop("total")
    )


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("key"), n_blocks)


def _meetings(
    members: DataFrame, block: Column, first_block: Column, last_block: Column
) -> DataFrame:
    """Return one row per set and block pair (``low``, ``high``), pairing its block with each in the inclusive range."""
    return (
        members.withColumn("block", block)
        .withColumn("other", explode(sequence(first_block, last_block)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .select(
            "key",
            "node",
            "copies",
            "n_shingles",
            "rank",
            "weight",
            "block",
            "low",
            "high",
        )
    )


def _pair_unconnected_sets(
    members: DataFrame, roots: DataFrame, block_weight: int, materialize: Materializer
) -> DataFrame:
    """Build block pairs covering all set pairs in a bucket, except those within its largest known component."""
    labeled_members = materialize(
        join_sized(members, roots, ["node"], "left").withColumn(
            "root", coalesce("root", "node")
        )
    )
    largest_weight = col("largest.weight")
    unresolved_buckets = materialize(
        labeled_members.groupBy("rank", "root")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("rank")
        .agg(
            F.sum("weight").alias("total"),
            F.max(struct("weight", "root")).alias("largest"),
        )
        .filter(col("total") > largest_weight)
    )
    n_other_blocks, n_largest_blocks = (
        ceil(weight / block_weight)
        for weight in (col("total") - largest_weight, largest_weight)
    )
    in_largest = col("root") == col("largest.root")
    block = when(
        in_largest, n_other_blocks + _assign_block(n_largest_blocks)
    ).otherwise(_assign_block(n_other_blocks))
    n_paired_blocks = when(in_largest, n_other_blocks).otherwise(
        n_other_blocks + n_largest_blocks
    )
    return _meetings(
        join_skewed(labeled_members, unresolved_buckets, ["rank"], spread_by=["key"]),
        block,
        lit(0),
        n_paired_blocks - 1,
    )


def _link_blocks(members: pa.Table, percent: int, count_links: bool) -> pa.RecordBatch:
    """Join the block pairs assigned to this task, skipping already connected sets unless ``count_links`` is set."""
    sort_columns = ["rank", "low", "high", "block", "n_shingles"]
    members = members.sort_by(
        [(name, "ascending") for name in sort_columns]
    ).combine_chunks()
    rank, low, high, block, sizes, copies = (
        members[name].to_numpy() for name in (*sort_columns, "copies")
    )
    shingles = TokenSets(*unpack_binary_array(members["shingles"], np.uint64))
    # Two sets can share several buckets. Count the pair only in the bucket of their rarest shared rank.
    rank_lists = members["ranks"].chunk(0)
    all_ranks = rank_lists.flatten().to_numpy()
    n_ranks = rank_lists.value_lengths().to_numpy()
    is_rarer = all_ranks < np.repeat(rank, n_ranks)
    rarer_ranks = TokenSets(
        counts_to_offsets(is_rarer)[counts_to_offsets(n_ranks)], all_ranks[is_rarer]
    )

    tree_starts, tree_sizes = find_runs(rank, low, high, block)
    self_join_trees = np.flatnonzero(low[tree_starts] == high[tree_starts])
    right_trees = np.flatnonzero(
        ~is_run_start(rank[tree_starts], low[tree_starts], high[tree_starts])
    )
    forest = SignatureForest(shingles, sizes, tree_sizes)
    roots = np.arange(len(members))
    n_links = np.zeros(len(members), np.int64)
    for left, right in forest.candidates(
        np.append(self_join_trees, right_trees - 1),
        np.append(self_join_trees, right_trees),
        percent,
    ):
        pairs = np.argsort(left, kind="stable")
        if not count_links:
            pairs = pairs[roots[left[pairs]] != roots[right[pairs]]]
        pairs = pairs[rarer_ranks.overlaps(left[pairs], right[pairs]) == 0]
        overlaps = shingles.overlaps(left[pairs], right[pairs])
        pairs = pairs[
            100 * overlaps
            >= percent * (sizes[left[pairs]] + sizes[right[pairs]] - overlaps)
        ]
        left, right = left[pairs], right[pairs]
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        union_components(roots, left, right)
    linked = np.flatnonzero(n_links)
    nodes = members["node"].chunk(0)
    return pa.record_batch(
        {
            "node": nodes.take(linked),
            "root": nodes.take(roots[linked]),
            "n_links": n_links[linked],
        }
    )


def _links(
    meetings: DataFrame,
    shared: DataFrame,
    percent: int,
    block_weight: int,
    count_links: bool,
) -> DataFrame:
    total_weight = meetings.agg(F.sum("weight")).first()[0] or 1
    n_tasks = math.ceil(total_weight / (BLOCKS_PER_TASK * block_weight))
    shingle_sets = shared.select("key", "shingles", col("ranks.rank").alias("ranks"))
    members = join_sized(shingle_sets, meetings, ["key"]).withColumn(
        "task", pmod(F.hash("rank", "low", "high"), n_tasks)
    )
    node_type = meetings.schema["node"].dataType.simpleString()
    schema = f"node {node_type}, root {node_type}, n_links long"
    return in_tasks(
        members,
        n_tasks,
        partial(_link_blocks, percent=percent, count_links=count_links),
        schema,
    )


def _find_all_links(members: DataFrame, join_blocks: JoinBlocks) -> DataFrame:
    n_blocks = col("n_blocks")
    return join_blocks(
        _meetings(members, _assign_block(n_blocks), lit(0), n_blocks - 1)
    )


def _find_spanning_links(
    members: DataFrame,
    join_blocks: JoinBlocks,
    block_weight: int,
    materialize: Materializer,
) -> DataFrame:
    """Find enough links to produce exactly the same connected components as the full set of links.

    The first pass joins each block with itself and its adjacent blocks. This resolves buckets of one or two blocks
    and connects big near-duplicate clusters in larger ones. The second pass joins the sets outside a bucket's
    largest component with every block.
    """
    block = col("block")
    n_blocks = col("n_blocks")
    prev_block = greatest(block - 1, lit(0))
    next_block = least(block + 1, n_blocks - 1)
    adjacent_links = join_blocks(
        _meetings(members, _assign_block(n_blocks), prev_block, next_block)
    )
    unresolved = members.filter(n_blocks > 2)
    if unresolved.isEmpty():
        return adjacent_links
    roots = connected_components(adjacent_links.select("node", "root"), materialize)
    remaining_links = join_blocks(
        _pair_unconnected_sets(unresolved, roots, block_weight, materialize)
    )
    return remaining_links.unionByName(roots.withColumn("n_links", lit(1)))


def _cluster_documents(
    documents: DataFrame,
    id_column: str,
    text: str,
    width: int,
    percent: int,
    weight: int,
    count_links: bool,
) -> DataFrame:
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Shingles need at least one word, and the similarity is a percentage from 1 to 100."
        )
    stats_schema = "key long, check long, n_shingles long, recurring array<struct<shingle: long, n_holders: long>>"
    texts = documents.select(
        row_key(id_column, text).alias("row"), null_to_empty(text).alias("text")
    )
    with steps(documents.sparkSession) as materialize:
        shingle_stats = materialize(
            with_struct_fields(
                texts,
                apply_in_chunks(
                    partial(_compute_shingle_stats, width=width),
                    stats_schema,
                    texts.text,
                ),
            ).drop("text")
        )
        rows = shingle_stats.select("row", *DIGEST_COLUMNS, "n_shingles")
        sets = materialize(deduplicate_by_digest(rows, "n_shingles"))
        shared = materialize(
            _find_shared_shingles(
                texts.select("text"), shingle_stats, width, materialize
            )
        )
        members = _build_candidate_buckets(sets, shared, percent, weight, materialize)

        def join_blocks(meetings: DataFrame) -> DataFrame:
            return materialize(
                _links(materialize(meetings), shared, percent, weight, count_links)
            )

        if count_links:
            return assign_components(
                rows, sets, _find_all_links(members, join_blocks), materialize
            )
        links = _find_spanning_links(
            materialize(members), join_blocks, weight, materialize
        )
        return assign_components(rows, sets, links, materialize).drop("n_links")


def jaccard_join(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = 5,
    percent: int = 75,
    block_weight: int = 250_000,
    count_links: bool = True,
) -> DataFrame:
    """Link and cluster documents whose shingle sets satisfy ``100 * intersection >= percent * union``.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words``
    words yields one shingle. A null text or one without words has an empty set and is never linked, even to its
    duplicates.

    Returns one row per input row, including duplicate rows: the id, ``n_shingles``, ``component_id`` (the smallest
    id in the connected component; null only if none of its rows has an id) and ``n_links`` (the number of other rows
    linked directly). ``block_weight``, roughly the number of shingles per block, affects only task size.

    Counting links takes quadratic time within a near-duplicate cluster. ``count_links=False`` avoids that cost and
    returns the same components, without the ``n_links`` column.
    """
    rows = _cluster_documents(
        documents, id_column, text, shingle_words, percent, block_weight, count_links
    )
    count_columns = ["n_links"] if count_links else []
    return rows.select(
        col("row.id").alias(id_column), "n_shingles", "component_id", *count_columns
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = 5,
    percent: int = 75,
    block_weight: int = 250_000,
) -> DataFrame:
    """Keep exactly one full row per ``jaccard_join`` component: the one with the smallest id.

    Ties on the id are broken by the hash of the text.
    """
    rows = _cluster_documents(
        documents,
        id_column,
        text,
        shingle_words,
        percent,
        block_weight,
        count_links=False,
    )
    key, row_number, is_duplicate = (
        unique_column_name(base_name, documents)
        for base_name in ("row", "repeat", "is_copy")
    )
    # Match the materialized key type exactly, so the join needs no cast and reuses the window's shuffle of the texts.
    keyed = documents.withColumn(
        key, row_key(id_column, text).cast(rows.schema["row"].dataType)
    )
    deduplicated = keyed.withColumn(
        row_number, F.row_number().over(Window.partitionBy(key).orderBy(key))
    ).filter(col(row_number) == 1)
    duplicates = rows.filter(~col("kept")).select(
        col("row").alias(key), lit(True).alias(is_duplicate)
    )
    return (
        join_sized(deduplicated, duplicates, [key], "left")
        .filter(isnull(is_duplicate))
        .drop(key, row_number, is_duplicate)
    )
