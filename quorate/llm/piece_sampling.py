"""Sample distinct SentencePiece segmentations of full texts with the Gumbel top-k trick, and decode them.

Adding Gumbel noise to the log probability of every segmentation and taking the top k is equivalent to sampling
without replacement. A* search finds those k without enumerating the rest (Maddison et al., 2014; Kool et al., 2019).
A hypothesis is a partial path, and its priority key is the maximum perturbed score of its completions. One child,
chosen in proportion to its probability, inherits that key, so the best hypothesis can be completed without
backtracking. The other children along the path are added to the agenda (a priority queue) with keys truncated at the
parent's key. The search is vectorized across the texts in a batch.

The noise is bounded, so once all path probabilities are low enough, no later branch can enter the agenda. A long text
is therefore searched only up to that point, and the rest of each path is sampled one chunk of segments at a time. The
samples are identical to those from the full lattice.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, xxhash64

from quorate.llm.arrays import (
    ODD_MULTIPLIER,
    to_list_array,
    mix64,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    find_runs,
    pack_binary_array,
    to_struct_array,
    unpack_binary_array,
)
from quorate.llm.frames import apply_in_chunks, null_to_empty, with_struct_fields
from quorate.llm.piece_lattice import PROBABILITY_SCALE, COST_SCALE, Lattice, Vocabulary

# A hypothesis follows sample ``parent`` up to offset ``byte``, then branches on ``edge``. The root has no edge.
HYPOTHESIS_DTYPE = np.dtype(
    [("key", float), ("parent", np.int64), ("byte", np.int64), ("edge", np.int64)]
)
INITIAL_LOOKAHEAD = 8
# The search uses about 100 bytes of memory per byte of text.
BATCH_BYTES = 1024 * 1024
SAMPLES_SCHEMA = "array<struct<ids: array<int>, log_probability: double, perturbed: double, log_inclusion: double>>"


def _draw_uniform(counters: np.ndarray) -> np.ndarray:
    """Draw uniform integers below ``PROBABILITY_SCALE`` from a stateless, counter-based RNG."""
    return (mix64(counters.view(np.uint64) * ODD_MULTIPLIER) >> np.uint64(32)).view(
        np.int64
    )


def _to_gumbel_noise(draws: np.ndarray | int) -> np.ndarray:
    return -np.log(-np.log((draws + 0.5) / PROBABILITY_SCALE))


LARGEST_NOISE = float(_to_gumbel_noise(PROBABILITY_SCALE - 1))


def _sample_paths(
    lattice: Lattice,
    path: np.ndarray,
    positions: np.ndarray,
    nodes: np.ndarray,
    streams: np.ndarray,
) -> None:
    """Sample edges from each node to the end of its segment, writing them to ``path`` in place."""
    while len(active := np.flatnonzero(nodes != lattice.end)):
        positions = positions[active]
        streams = streams[active]
        edges = lattice.draw_edges(nodes[active], _draw_uniform(streams + positions))
        path[positions] = edges
        positions = positions + lattice.lengths[edges]
        nodes = lattice.targets[edges]


def _derive_stream_seeds(seeds: np.ndarray, stream_idx: int) -> np.ndarray:
    return mix64((seeds + stream_idx + 1).view(np.uint64)).view(np.int64)


class _SearchState:
    """A* state with one agenda per text, sorted best first and pruned to the hypotheses that may still be needed."""

    def __init__(self, lattice: Lattice, seeds: np.ndarray, k: int):
        self.lattice, self.seeds = lattice, seeds
        # The edge starting at each (sample, byte offset), or -1 if there is none.
        self.paths = np.full((k, lattice.n_bytes), -1, np.int32)
        self.agenda = np.full(
            (len(seeds), k + 1), np.array((-np.inf, 0, 0, -1), HYPOTHESIS_DTYPE)
        )
        self.agenda["key"][:, 0] = _to_gumbel_noise(_draw_uniform(seeds))
        self.agenda["byte"][:, 0] = lattice.row_bytes[:-1]

    def _streams(self, stream_idx: int) -> np.ndarray:
        """Return per-text offsets that convert batch positions to RNG counters independent of batching."""
        return (
            _derive_stream_seeds(self.seeds, stream_idx) - self.lattice.row_bytes[:-1]
        )

    def next_sample(
        self, sample_idx: int
    ) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
        """Pop and complete each text's best hypothesis. Return the keys (-inf if exhausted), scores and piece ids."""
        best, self.agenda = self.agenda[:, 0], self.agenda[:, 1:]
        resume_positions = self._complete(best, sample_idx)
        positions = np.flatnonzero(self.paths[sample_idx] >= 0)
        edges = self.paths[sample_idx][positions].astype(np.intp)
        offsets = np.searchsorted(positions, self.lattice.row_bytes)
        cum_costs = counts_to_offsets(self.lattice.costs[edges])
        self._branch(
            best["key"],
            sample_idx,
            positions,
            edges,
            offsets,
            cum_costs,
            np.searchsorted(positions, resume_positions),
        )
        return (
            best["key"],
            -np.diff(cum_costs[offsets]) / COST_SCALE,
            to_list_array(np.diff(offsets), self.lattice.pieces[edges]),
        )

    def _complete(self, best: np.ndarray, sample_idx: int) -> np.ndarray:
        """Sample the rest of each path, all segments at once. Return the byte offset where each text resumed."""
        lattice = self.lattice
        path = self.paths[sample_idx]
        starts = lattice.row_bytes[:-1]
        ends = lattice.row_bytes[1:]
        resume_positions = np.where(best["key"] > -np.inf, best["byte"], ends)
        branch_rows = np.flatnonzero(best["edge"] >= 0)
        branches = best[branch_rows]
        prefix_positions = concat_ranges(
            starts[branch_rows], branches["byte"] - starts[branch_rows]
        )
        path[prefix_positions] = self.paths[
            np.repeat(branches["parent"], branches["byte"] - starts[branch_rows]),
            prefix_positions,
        ]
        path[branches["byte"]] = branches["edge"]
        resume_positions[branch_rows] += lattice.lengths[branches["edge"]]

        first, last = np.searchsorted(lattice.segment_bytes, [resume_positions, ends])
        segments = concat_ranges(first, last - first)
        streams = self._streams(2 * sample_idx)
        positions = np.append(
            lattice.segment_bytes[segments], resume_positions[branch_rows]
        )
        nodes = np.append(
            lattice.segment_nodes[segments], lattice.targets[branches["edge"]]
        )
        streams = np.append(np.repeat(streams, last - first), streams[branch_rows])
        _sample_paths(lattice, path, positions, nodes, streams)
        return resume_positions

    def _branch(
        self,
        keys: np.ndarray,
        sample_idx: int,
        positions: np.ndarray,
        edges: np.ndarray,
        offsets: np.ndarray,
        cum_costs: np.ndarray,
        cursors: np.ndarray,
    ) -> None:
        """Add the alternative edges along the new paths to the agenda as candidates, starting at step ``cursors``.

        Noise is bounded and path probability only decreases, so stop early once no branch can enter the agenda.
        """
        lattice = self.lattice
        streams = self._streams(2 * sample_idx + 1)
        lookahead = INITIAL_LOOKAHEAD
        while True:
            upper_bounds = (
                cum_costs[offsets[:-1]] - cum_costs[cursors]
            ) / COST_SCALE + LARGEST_NOISE
            counts = np.minimum(offsets[1:] - cursors, lookahead) * (
                upper_bounds >= self.agenda["key"][:, -1]
            )
            if not counts.any():
                return
            steps = concat_ranges(cursors, counts)
            nodes = lattice.sources[edges[steps]]
            degrees = lattice.first_edges[nodes + 1] - lattice.first_edges[nodes]
            alt_edges = concat_ranges(lattice.first_edges[nodes], degrees - 1)
            rows = np.repeat(counts_to_group_ids(counts), degrees - 1)
            steps = np.repeat(steps, degrees - 1)
            alt_edges += alt_edges >= edges[steps]
            counters = (
                streams[rows]
                + positions[steps]
                + (lattice.lengths[alt_edges].astype(np.int64) << 40)
            )
            scores = (
                cum_costs[offsets[rows]] - cum_costs[steps] - lattice.costs[alt_edges]
            ) / COST_SCALE
            scores += _to_gumbel_noise(_draw_uniform(counters))
            eligible = np.flatnonzero(scores >= self.agenda["key"][rows, -1])
            candidates = np.empty(len(eligible), HYPOTHESIS_DTYPE)
            # Convert an unconditioned Gumbel variable to one truncated at its parent's key.
            candidates["key"] = -np.logaddexp(-keys[rows[eligible]], -scores[eligible])
            candidates["parent"], candidates["byte"], candidates["edge"] = (
                sample_idx,
                positions[steps[eligible]],
                alt_edges[eligible],
            )
            self._admit(rows[eligible], candidates)
            cursors = cursors + counts
            lookahead = 2 * lookahead

    def _admit(self, rows: np.ndarray, candidates: np.ndarray) -> None:
        n_rows, width = self.agenda.shape
        rows = np.append(np.repeat(np.arange(n_rows), width), rows)
        hypotheses = np.append(self.agenda, candidates)
        order = np.lexsort((-hypotheses["key"], rows))
        self.agenda = hypotheses[
            order[counts_to_offsets(np.bincount(rows))[:-1, None] + np.arange(width)]
        ]


def _log_inclusion_probability(margin: np.ndarray) -> np.ndarray:
    """Return the log probability that a score ``margin`` above a threshold exceeds it after adding Gumbel noise.

    This equals ``log(1 - exp(-exp(margin)))``.
    """
    return np.where(
        margin < -30, margin, np.log(-np.expm1(-np.exp(np.clip(margin, -30, 30))))
    )


class _SearchResult(NamedTuple):
    """``keys``, ``scores`` and ``ids`` per sample and text. ``bars`` holds each text's threshold: its next best key."""

    keys: np.ndarray
    scores: np.ndarray
    ids: list[pa.ListArray]
    bars: np.ndarray


def _search(
    texts: pa.Array, seeds: np.ndarray, vocabulary: Vocabulary, k: int, alpha: float
) -> _SearchResult:
    state = _SearchState(Lattice(texts, vocabulary, alpha), seeds, k)
    keys, scores, ids = zip(*(state.next_sample(sample_idx) for sample_idx in range(k)))
    return _SearchResult(
        np.array(keys), np.array(scores), list(ids), state.agenda["key"][:, 0]
    )


def _search_in_chunks(
    text: pa.Array,
    seed: np.ndarray,
    vocabulary: Vocabulary,
    k: int,
    alpha: float,
    run_bytes: int,
) -> _SearchResult:
    """Run ``_search`` on one long text, building its lattice in chunks of about ``run_bytes``."""
    _, data = unpack_binary_array(text)

    def slice_text(start: int, end: int) -> pa.Array:
        return pack_binary_array(np.array([start, end]), data, pa.string())

    end = vocabulary.next_cut(data, run_bytes)
    result = _search(slice_text(0, end), seed, vocabulary, k, alpha)
    while end < len(data) and result.scores.max() + LARGEST_NOISE >= result.bars[0]:
        end = vocabulary.next_cut(data, 2 * end)
        result = _search(slice_text(0, end), seed, vocabulary, k, alpha)
    pieces = [[ids.values.to_numpy()] for ids in result.ids]
    costs = np.rint(-result.scores * COST_SCALE).astype(np.int64)
    while (start := end) < len(data):
        end = vocabulary.next_cut(data, start + run_bytes)
        lattice = Lattice(slice_text(start, end), vocabulary, alpha, before="")
        for sample_idx in range(k):
            path = np.full(lattice.n_bytes, -1, np.int32)
            # Add 1 because positions in the full text include the prepended space.
            streams = np.repeat(
                _derive_stream_seeds(seed, 2 * sample_idx) + start + 1,
                len(lattice.segment_bytes),
            )
            _sample_paths(
                lattice, path, lattice.segment_bytes, lattice.segment_nodes, streams
            )
            edges = path[path >= 0]
            pieces[sample_idx].append(lattice.pieces[edges])
            costs[sample_idx] += lattice.costs[edges].sum()
    ids = [
        to_list_array(np.array([len(sample_ids)]), sample_ids)
        for sample_ids in map(np.concatenate, pieces)
    ]
    return result._replace(scores=-costs / COST_SCALE, ids=ids)


def _build_sample_structs(
    texts: pa.Array, result: _SearchResult, vocabulary: Vocabulary
) -> pa.Array:
    (keys, scores, ids, thresholds), originals = result, texts.cast(pa.binary())
    exists = keys > -np.inf
    round_trips = np.array(
        [
            pc.equal(vocabulary.decode(sample_ids), originals).to_numpy(
                zero_copy_only=False
            )
            for sample_ids in ids
        ]
    )
    samples = to_struct_array(
        ids=pa.concat_arrays(ids),
        log_probability=scores.ravel(),
        perturbed=keys.ravel(),
        log_inclusion=_log_inclusion_probability(scores - thresholds).ravel(),
    )
    samples_by_text = samples.take(np.arange(keys.size).reshape(keys.shape).T[exists.T])
    return to_struct_array(
        samples=to_list_array(exists.sum(axis=0), samples_by_text),
        round_trip=(round_trips | ~exists).all(axis=0),
    )


def sample_batch(
    texts: pa.Array,
    seeds: pa.Array,
    vocabulary: Vocabulary,
    k: int,
    alpha: float,
    run_bytes: int = BATCH_BYTES,
) -> pa.Array:
    """Return each text's ``samples`` and whether they all round-trip. ``run_bytes`` does not affect the results."""
    is_long = pc.binary_length(texts).to_numpy() > run_bytes
    results = []
    for start, count in zip(*find_runs(np.where(is_long, np.arange(len(texts)), -1))):
        search = (
            partial(_search_in_chunks, run_bytes=run_bytes)
            if is_long[start]
            else _search
        )
        rows = slice(start, start + count)
        search_result = search(
            texts[rows], seeds[rows].to_numpy(), vocabulary, k, alpha
        )
        results.append(_build_sample_structs(texts[rows], search_result, vocabulary))
    return pa.concat_arrays(results)


def sample_segmentations(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    key: str = "doc_id",
    text: str = "text",
    k: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Add ``samples`` (``k`` distinct segmentations of each text) and ``round_trip`` (whether all decode back to it).

    Each sample contains its piece ``ids``, its ``log_probability``, the ``perturbed`` score used to order the samples,
    and ``log_inclusion``, its log probability of being in the top k given the next best score. Weighting samples by
    ``exp(log_probability - log_inclusion)`` gives unbiased estimates. A lower ``alpha`` flattens the distribution.

    Sampling is deterministic given the text, the row's ``key`` and ``seed``, so duplicate rows and retried tasks get
    the same samples. Null keys are treated like any other key. A text with at most ``k`` segmentations yields all of
    them, each with inclusion probability 1. A null or empty text yields a single empty segmentation.

    Long texts are encoded in 1 MB chunks without truncation. Apart from the output, more memory is needed only when a
    span longer than a chunk has no segment boundary, or starts the text and has almost no alternative segmentations.
    """
    if k < 1 or alpha < 0:
        raise ValueError("At least one sample is needed, and alpha cannot be negative.")
    sample_fn = partial(sample_batch, vocabulary=vocabulary, k=k, alpha=alpha)
    seeds = xxhash64(col(key).cast("string"), lit(seed))
    sampled = apply_in_chunks(
        sample_fn,
        f"samples {SAMPLES_SCHEMA}, round_trip boolean",
        null_to_empty(text),
        seeds,
        size=BATCH_BYTES,
    )
    return with_struct_fields(documents, sampled)


def decode_pieces(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ids to text.

    Control ids decode to an empty string, and invalid UTF-8 bytes are replaced with U+FFFD. The result is null if
    the array is null or contains a null or out-of-range id.
    """
    return make_valid_utf8(
        apply_in_chunks(vocabulary.decode, "binary", ids).cast("string")
    )
