"""Count shared roll calls and agreements for each voter pair without enumerating the pairs of each roll call.

A self-join turns a roll call of m voters into m(m-1)/2 rows. Instead, each task receives a sorted partition
of whole roll calls and multiplies indicator matrices. If P marks who was present at each roll call and C marks
the members of each camp (the voters who voted the same way in a roll call), then P'P counts co-occurrences
and C'C counts agreements. Thousands of roll calls then yield one row per pair. Range
partitioning keeps a small group in one task and splits a large one across as many as it needs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

# A block of roll calls is recursively halved while its matrices would be too large or too sparse for these limits.
MAX_MATRIX_CELLS = 4_000_000
DENSE_VOTER_THRESHOLD = 160
MIN_DENSITY = 0.25
ROWS_PER_OUTPUT_BATCH = 200_000


class _BallotBatch:
    """The ballots of one Arrow batch, dictionary-encoded as flat integer arrays."""

    def __init__(self, batch: pa.RecordBatch):
        votes = batch.column("votes")
        voters, choices, *sizes = votes.flatten().flatten()
        lengths = pc.list_value_length(votes).to_numpy()
        encoded = voters.dictionary_encode()
        name_order = pc.sort_indices(encoded.dictionary).to_numpy()
        choices = choices.dictionary_encode()

        self.names = encoded.dictionary.take(name_order)
        self.offsets = np.concatenate([[0], np.cumsum(lengths)])
        self.focus = batch.column("focus") if "focus" in batch.schema.names else None
        self.weight = batch.column("weight").to_numpy()
        self.roll = np.repeat(np.arange(len(votes)), lengths)
        self.voter = np.argsort(name_order)[encoded.indices.to_numpy()]
        self.size = sizes[0].to_numpy() if sizes else np.ones(len(voters))
        # Camp IDs are assigned in order of first appearance, so consecutive roll calls have consecutive IDs.
        camp_keys = pa.array(
            self.roll * len(choices.dictionary) + choices.indices.to_numpy()
        )
        self.camp = camp_keys.dictionary_encode().indices.to_numpy()

    def count(
        self, start: int, stop: int, with_self: bool
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield arrays (first row, a, b, shared, agreed, own) for the pairs that co-occur in rows [start, stop)."""
        span = slice(self.offsets[start], self.offsets[stop])
        if span.start == span.stop:
            return
        voters, col_idx = np.unique(self.voter[span], return_inverse=True)
        width = len(voters)
        size = self.size[span]
        weight = self.weight[self.roll[span]]
        camp_idx = self.camp[span] - self.camp[span.start]
        too_large = (int(camp_idx.max()) + 1) * width > MAX_MATRIX_CELLS
        too_sparse = (
            width > DENSE_VOTER_THRESHOLD
            and len(col_idx) < MIN_DENSITY * (stop - start) * width
        )
        if stop - start > 1 and (too_large or too_sparse):
            middle = (start + stop) // 2
            yield from self.count(start, middle, with_self)
            yield from self.count(middle, stop, with_self)
            return
        shared = _weighted_gram(self.roll[span] - start, col_idx, size, weight, width)
        agreed = _weighted_gram(camp_idx, col_idx, size, weight, width)
        if self.focus is not None:
            in_focus = pc.is_in(
                self.names.take(voters), self.focus[start].values
            ).to_numpy(zero_copy_only=False)
            shared *= in_focus | in_focus[:, None]
        a, b = np.nonzero(np.triu(shared, 0 if with_self else 1))
        self_counts = np.bincount(col_idx, weight * size, width)[a] * (a == b)
        yield np.full(len(a), start), voters[a], voters[b], shared[a, b], agreed[
            a, b
        ], self_counts


def _weighted_gram(
    row_idx: np.ndarray,
    col_idx: np.ndarray,
    size: np.ndarray,
    weight: np.ndarray,
    width: int,
) -> np.ndarray:
    height = int(row_idx.max()) + 1
    matrix = np.bincount(
        row_idx.astype(np.int64) * width + col_idx, size, height * width
    ).reshape(height, width)
    row_weight = np.zeros(height)
    row_weight[row_idx] = weight
    return (matrix.T * row_weight) @ matrix


def _group_bounds(
    batch: pa.RecordBatch, by: Sequence[str]
) -> Iterator[tuple[int, int]]:
    is_boundary = np.zeros(batch.num_rows - 1, dtype=bool)
    for name in by:
        is_boundary |= (
            np.diff(batch.column(name).dictionary_encode("encode").indices.to_numpy())
            != 0
        )
    return pairwise([0, *(np.flatnonzero(is_boundary) + 1), batch.num_rows])


def _build_output_batch(
    groups: pa.RecordBatch, names: pa.Array, blocks: list[tuple[np.ndarray, ...]]
) -> pa.RecordBatch:
    row_idx, a, b, *counts = map(np.concatenate, zip(*blocks))
    arrays = [
        *(column.take(row_idx) for column in groups.columns),
        names.take(a),
        names.take(b),
        *counts,
    ]
    return pa.record_batch(
        arrays, names=[*groups.schema.names, "a", "b", "shared", "agreed", "own"]
    )


def _count_pairs(
    batches: Iterator[pa.RecordBatch], by: list[str], with_self: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ballots = _BallotBatch(batch)
        blocks = []
        n_rows = 0
        for start, stop in _group_bounds(batch, by):
            for block in ballots.count(start, stop, with_self):
                blocks.append(block)
                n_rows += len(block[0])
                if n_rows >= ROWS_PER_OUTPUT_BATCH:
                    yield _build_output_batch(batch.select(by), ballots.names, blocks)
                    blocks, n_rows = [], 0
        if n_rows:
            yield _build_output_batch(batch.select(by), ballots.names, blocks)


def partial_pair_counts(
    roll_calls: DataFrame, by: Sequence[str], *, with_self: bool = False
) -> DataFrame:
    """Count co-occurrences and agreements per group and voter pair, as partial sums that need a final aggregation.

    ``roll_calls`` has one row per roll call: the ``by`` columns; ``votes``, an array of structs
    (voter, vote) or (voter, vote, size); an optional row ``weight``; and any other identifying
    columns. A voter, such as a party, may appear more than once per row. If a ``focus`` array is given,
    it must be constant within each group, and only pairs with a voter in it are returned. A ``piece``
    column that salts large groups avoids the sampling pass otherwise needed to balance the partitions.

    The result has the ``by`` columns, ``a`` and ``b`` in code point order, ``shared`` and ``agreed``.
    ``with_self`` adds rows with a = b, where ``own`` is the contribution of ballots paired with themselves. Each
    array element represents ``size`` ballots.
    """
    array_cols = [name for name in ("votes", "focus") if name in roll_calls.columns]
    id_cols = [
        name for name in roll_calls.columns if name not in (*by, *array_cols, "weight")
    ] or ["votes"]
    weight = col("weight") if "weight" in roll_calls.columns else lit(1)
    # Roll calls with the same first voter tend to have the same voters, which keeps the matrices dense.
    first_voter = array_min(
        col("votes")[roll_calls.schema["votes"].dataType.elementType.names[0]]
    )
    if "piece" in roll_calls.columns:
        partitioned = roll_calls.repartition(*by, "piece")
    else:
        partitioned = roll_calls.repartitionByRange(
            *by, first_voter, xxhash64(*id_cols)
        )
    sorted_df = partitioned.sortWithinPartitions(*by, first_voter).select(
        *by, weight.cast("double").alias("weight"), *array_cols
    )
    schema = StructType(
        [StructField(name, roll_calls.schema[name].dataType) for name in by]
        + [StructField(name, StringType()) for name in ("a", "b")]
        + [StructField(name, DoubleType()) for name in ("shared", "agreed", "own")]
    )
    return sorted_df.mapInArrow(
        partial(_count_pairs, by=list(by), with_self=with_self), schema
    )


def pair_counts(
    roll_calls: DataFrame, by: Sequence[str], *, with_self: bool = False
) -> DataFrame:
    """Aggregate ``partial_pair_counts`` into the integer totals ``n_shared``, ``n_agreed`` and ``n_own``."""
    totals = (
        F.sum(name).cast("bigint").alias(f"n_{name}")
        for name in ("shared", "agreed", "own")
    )
    return (
        partial_pair_counts(roll_calls, by, with_self=with_self)
        .groupBy(*by, "a", "b")
        .agg(*totals)
    )


def symmetrize_pairs(
    pairs: DataFrame, a_cols: Sequence[str] = ("a",), b_cols: Sequence[str] = ("b",)
) -> DataFrame:
    """Emit each pair in both directions in a single pass over the input. Self-pairs are emitted once."""
    pair_cols = [*a_cols, *b_cols]
    swapped = struct(
        *(
            col(source).alias(target)
            for source, target in zip([*b_cols, *a_cols], pair_cols)
        )
    )
    other_cols = [name for name in pairs.columns if name not in pair_cols]
    pair = struct(*pair_cols)
    return pairs.select(
        *other_cols,
        inline(when(pair == swapped, array(pair)).otherwise(array(pair, swapped))),
    )
