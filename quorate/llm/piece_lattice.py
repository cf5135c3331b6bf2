"""A SentencePiece vocabulary and the lattice of all possible segmentations of a batch of texts."""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from quorate.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    find_runs,
    pack_binary_array,
    unpack_binary_array,
)
from quorate.llm.words import concat_texts

SPACE_MARKER = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"
# Costs and probabilities are fixed-point integers so their sums do not depend on the other texts in the batch.
COST_SCALE = 2**30
PROBABILITY_SCALE = 2**32
SPLIT_SEARCH_BYTES = 4096


class Vocabulary:
    """A piece vocabulary: ``spellings`` holds the bytes of each id, and ``log_weights`` scores the matchable pieces.

    Where no piece matches, the byte falls back to its id in ``byte_ids``, so every text has a segmentation.
    """

    def __init__(
        self,
        piece_bytes: Sequence[bytes],
        log_weights: Mapping[int, float],
        byte_ids: Sequence[int],
    ):
        self.spellings = pa.array(piece_bytes, pa.binary())
        self.byte_ids = np.array(byte_ids, np.int32)
        self.log_weights = np.full(
            len(piece_bytes), min(log_weights.values(), default=0.0)
        )
        self.log_weights[list(log_weights)] = list(log_weights.values())
        piece_to_id = {piece_bytes[piece_id]: piece_id for piece_id in log_weights}
        children = defaultdict(set)
        self.are_adjacent = np.zeros(256 * 256, bool)
        for piece in piece_to_id:
            for depth, byte in enumerate(piece):
                children[piece[:depth]].add(byte)
        self.are_adjacent[
            [
                first << 8 | second
                for piece in piece_to_id
                for first, second in pairwise(piece)
            ]
        ] = True
        # Double-array trie: a byte transitions to ``bases[state] + byte`` if that slot's parent is ``state``.
        states, bases, next_free = {b"": 0}, {}, 256
        for prefix in sorted(children, key=len):
            bases[prefix] = next_free - min(children[prefix])
            states.update(
                {
                    prefix + bytes([byte]): bases[prefix] + byte
                    for byte in children[prefix]
                }
            )
            next_free = bases[prefix] + max(children[prefix]) + 1
        self.bases, self.parents, self.pieces = np.full(
            (3, next_free + 256), [[0], [-1], [-1]], np.int32
        )
        self.bases[[states[prefix] for prefix in bases]] = list(bases.values())
        self.parents[list(states.values())[1:]] = [
            states[prefix[:-1]] for prefix in states if prefix
        ]
        self.pieces[[states[piece] for piece in piece_to_id]] = list(
            piece_to_id.values()
        )

    def matches(
        self, data: np.ndarray, starts: np.ndarray, max_lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return (start index, id, length) arrays for pieces of up to ``max_lengths`` bytes at ``starts``, longest first."""
        start_indices = np.arange(len(starts))
        states = np.zeros(len(starts), np.int32)
        results = []
        while len(start_indices):
            next_states = (
                self.bases[states] + data[starts[start_indices] + len(results)]
            )
            active = np.flatnonzero(self.parents[next_states] == states)
            start_indices = start_indices[active]
            states = next_states[active]
            terminal = np.flatnonzero(self.pieces[states] >= 0)
            results.append(
                (
                    start_indices[terminal],
                    self.pieces[states[terminal]],
                    np.full(len(terminal), len(results) + 1, np.int16),
                )
            )
            active = np.flatnonzero(max_lengths[start_indices] > len(results))
            start_indices = start_indices[active]
            states = states[active]
        is_unmatched = np.ones(len(starts), bool)
        is_unmatched[np.concatenate([indices for indices, _, _ in results])] = False
        unmatched = np.flatnonzero(is_unmatched)
        results.append(
            (
                unmatched,
                self.byte_ids[data[starts[unmatched]]],
                np.ones(len(unmatched), np.int16),
            )
        )
        start_indices, piece_ids, lengths = map(np.concatenate, zip(*reversed(results)))
        order = np.argsort(start_indices, kind="stable")
        return start_indices[order], piece_ids[order], lengths[order]

    def next_cut(self, data: np.ndarray, start: int) -> int:
        """Return the first character boundary at or after ``start`` that no piece can span, or ``len(data)`` if none."""
        for offset in range(start, len(data), SPLIT_SEARCH_BYTES):
            window = data[offset - 1 : offset + SPLIT_SEARCH_BYTES].astype(np.uint16)
            is_boundary = ~self.are_adjacent[window[:-1] << 8 | window[1:]] & (
                window[1:] & 0xC0 != 0x80
            )
            if is_boundary.any():
                return offset + int(is_boundary.argmax())
        return len(data)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, returning null if the list is null or contains an invalid id."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        piece_bytes = self.spellings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.spellings)))
        )
        texts = pc.binary_join(
            to_list_array(ids.value_lengths().fill_null(0).to_numpy(), piece_bytes), b""
        )
        texts = pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
        )
        return pc.if_else(ids.is_valid(), texts, None)


def load_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Load a vocabulary from a model file, by default ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.

    Executors do not need the file. The model must be lossless, with byte fallback, a leading space and no other
    normalization. Unigram scores are already log probabilities. BPE models provide only merge ranks, which are
    converted to probabilities using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    probe = " Aﬁ  ２\t"
    if not all(map(model.is_byte, byte_ids)) or model.normalize(
        probe
    ) != f" {probe}".replace(" ", SPACE_MARKER):
        raise ValueError(
            "The model must have byte fallback and must leave texts as they are."
        )
    piece_bytes, scores = [b""] * len(model), {}
    for piece_id in range(len(model)):
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_unused(piece_id)
            or model.is_byte(piece_id)
        ):
            piece_bytes[piece_id] = (
                model.id_to_piece(piece_id).replace(SPACE_MARKER, " ").encode()
            )
            scores[piece_id] = model.get_score(piece_id)
    for byte, piece_id in enumerate(byte_ids):
        piece_bytes[piece_id] = bytes([byte])
    if all(score.is_integer() for score in scores.values()):
        zipf_weights = 1 / np.arange(1, len(scores) + 1)
        scores = dict(zip(scores, np.log(zipf_weights / zipf_weights.sum())))
    return Vocabulary(piece_bytes, scores, byte_ids)


class Lattice:
    """All segmentations of a batch of texts, with probability proportional to ``prod(piece weights) ** alpha``.

    Texts are split into independent segments, about one per word, at byte pairs that occur in no piece. Identical
    segments are deduplicated and share nodes. A node's edges run from ``first_edges[node]`` to the next node's offset.
    ``costs`` holds each edge's negative log probability given its source node, marginalized over all continuations,
    so the cost of a partial path is an exact heuristic for its best completion.

    Each text is prefixed with ``before``, which is a space unless the text continues a previous one.
    """

    def __init__(
        self, texts: pa.Array, vocabulary: Vocabulary, alpha: float, before: str = " "
    ):
        self.row_bytes, data = concat_texts(texts, before)
        self.n_bytes = len(data)
        is_boundary = np.append(
            True, ~vocabulary.are_adjacent[data[:-1].astype(np.uint16) << 8 | data[1:]]
        )
        is_boundary[self.row_bytes[:-1]] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pack_binary_array(
            np.append(boundaries, len(data)), data
        ).dictionary_encode()
        offsets, segment_data = unpack_binary_array(segments.dictionary)

        # Order nodes by the bytes remaining in their segment, so each depends only on lower-numbered nodes.
        sizes = np.diff(offsets)
        remaining_bytes = (np.repeat(sizes, sizes) - concat_ranges(0, sizes)).astype(
            np.min_scalar_type(sizes.max())
        )
        positions = np.argsort(remaining_bytes, kind="stable")
        self.end = len(positions)
        remaining_bytes = remaining_bytes[positions]
        position_to_node = np.full(self.end + 1, self.end)
        position_to_node[positions] = np.arange(self.end)
        self.sources, self.pieces, self.lengths = vocabulary.matches(
            segment_data, positions, remaining_bytes
        )
        self.first_edges = counts_to_offsets(np.bincount(self.sources))
        has_successor = self.lengths < remaining_bytes[self.sources]
        self.targets = np.where(
            has_successor,
            position_to_node[positions[self.sources] + self.lengths],
            self.end,
        )
        self._weigh(alpha * vocabulary.log_weights[self.pieces], remaining_bytes)

        # Skip empty texts so that their leading space is not tokenized.
        n_segments = np.diff(np.searchsorted(boundaries, self.row_bytes))
        in_nonempty_text = np.repeat(np.diff(self.row_bytes) > len(before), n_segments)
        self.segment_bytes = boundaries[in_nonempty_text]
        self.segment_nodes = position_to_node[offsets[:-1]][
            segments.indices.to_numpy()[in_nonempty_text]
        ]

    def _weigh(self, scores: np.ndarray, remaining_bytes: np.ndarray) -> None:
        backward_scores = np.zeros(self.end + 1)
        for start, count in zip(*find_runs(remaining_bytes)):
            edge_offsets = self.first_edges[start : start + count + 1]
            edges = slice(edge_offsets[0], edge_offsets[-1])
            scores[edges] += backward_scores[self.targets[edges]]
            backward_scores[start : start + count] = np.logaddexp.reduceat(
                scores[edges], edge_offsets[:-1] - edge_offsets[0]
            )
        scores -= backward_scores[self.sources]
        self.costs = np.rint(-COST_SCALE * scores).astype(np.int64)
        # Inverse CDF sampling: a sample selects the node's first edge whose cumulative limit exceeds it.
        cumulative_probs = counts_to_offsets(
            np.rint(PROBABILITY_SCALE * np.exp(scores)).astype(np.int64)
        )
        self.limits = (
            cumulative_probs[1:] - cumulative_probs[self.first_edges[self.sources]]
        )
        self.limits[self.first_edges[1:] - 1] = PROBABILITY_SCALE

    def draw_edges(self, nodes: np.ndarray, samples: np.ndarray) -> np.ndarray:
        """Select one outgoing edge per node, given uniform ``samples`` in ``[0, PROBABILITY_SCALE)``."""
        edges = self.first_edges[nodes]
        pending = np.flatnonzero(samples >= self.limits[edges])
        while len(pending):
            edges[pending] += 1
            pending = pending[samples[pending] >= self.limits[edges[pending]]]
        return edges
