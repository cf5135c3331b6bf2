"""Tokenize a batch of texts and hash the words directly on the UTF-8 bytes, without creating Python strings."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quorate.llm.arrays import (
    ODD_MULTIPLIER,
    mix64,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    pack_binary_array,
    unpack_binary_array,
)

NOT_SPACE = r"[^\x20\x09-\x0D]"
LANE_BYTES = 8
LANE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(LANE_BYTES + 1)], np.uint64
)


def concat_texts(texts: pa.Array, prefix: str) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts, prepending the ``prefix`` character to each, and return the offsets and bytes."""
    return unpack_binary_array(
        pc.binary_join_element_wise("", texts.cast(pa.string()), prefix)
    )


class TokenizedTexts:
    """A batch of texts split into words, each a maximal run of characters matching ``word_char_pattern``.

    The pattern must be a character class that lists only ASCII characters and does not match the line feed.

    ``data`` holds the texts, each preceded by a line feed. ``starts`` and ``ends`` are the words' byte offsets in it,
    and the words of row ``r`` are those from ``row_offsets[r]`` to ``row_offsets[r + 1]``.
    """

    def __init__(
        self, texts: pa.Array, word_char_pattern: str, *, fold_ascii: bool = False
    ):
        self.row_bytes, data = concat_texts(texts, "\n")
        content = data.tobytes() + b"\n" * LANE_BYTES
        self.content = content.lower() if fold_ascii else content
        self.data = np.frombuffer(self.content, np.uint8)
        matches = re.compile(word_char_pattern).match
        in_word = np.frombuffer(
            self.content.translate(
                bytes(bool(matches(chr(byte))) for byte in range(256))
            ),
            bool,
        )
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts, self.ends = self._edges[::2].copy(), self._edges[1::2].copy()
        self.row_offsets = np.searchsorted(self.starts, self.row_bytes)
        self.counts = np.diff(self.row_offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def rows(self) -> np.ndarray:
        return counts_to_group_ids(self.counts)

    def strings(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the words at ``indices``, or all words by default, as an Arrow string array."""
        words_and_separators = pack_binary_array(
            np.append(self._edges, len(self.data)), self.data, pa.string()
        )
        return words_and_separators.take(
            2 * (np.arange(len(self)) if indices is None else indices)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes in 8-byte lanes."""
        lane_view = np.ndarray(
            len(self.data) - LANE_BYTES + 1, "<u8", self.content, strides=(1,)
        )
        sizes = self.ends - self.starts
        hashes = mix64(
            lane_view[self.starts] & LANE_MASKS[np.minimum(sizes, LANE_BYTES)]
        ) + sizes.view(np.uint64)
        if len(long_indices := np.flatnonzero(sizes > LANE_BYTES)):
            n_extra_lanes = (sizes[long_indices] - 1) // LANE_BYTES
            lane_offsets = LANE_BYTES * concat_ranges(1, n_extra_lanes)
            lane_sizes = np.minimum(
                np.repeat(sizes[long_indices], n_extra_lanes) - lane_offsets, LANE_BYTES
            )
            lanes = (
                lane_view[
                    np.repeat(self.starts[long_indices], n_extra_lanes) + lane_offsets
                ]
                & LANE_MASKS[lane_sizes]
            )
            lanes = mix64(lanes + lane_offsets.view(np.uint64) * ODD_MULTIPLIER)
            hashes[long_indices] += np.add.reduceat(
                lanes, counts_to_offsets(n_extra_lanes)[:-1]
            )
        return hashes

    def code_points(
        self, rows: np.ndarray, *byte_offsets: np.ndarray
    ) -> list[np.ndarray]:
        """Convert byte offsets in ``data`` to code point offsets from the start of each row's text."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        row_starts, *char_offsets = (
            pos - np.searchsorted(continuations, pos)
            for pos in (self.row_bytes[rows] + 1, *byte_offsets)
        )
        return [offsets - row_starts for offsets in char_offsets]
