"""Counting quotient filters with full remainders: compact, exact counters whose keys can all be recovered.

The ids of an n-gram are packed into 64-bit lanes, and the first lane is permuted so that its high bits are uniformly
distributed. Those bits form the quotient, which is stored implicitly: one bitmap marks the occupied quotients, and
another marks the last slot of each run. Slots store the remainders in sorted order, so filters can be merged like
sorted lists and partitioned by key prefix. Filters are built in bulk and immutable, so they need no empty slots.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from quorate.llm.arrays import combine_hashes, find_runs

# The multipliers are odd so that they are invertible modulo any power of two.
MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
MIN_HEAD_BITS = 32
# Counters are one byte each. This sentinel means the actual count is stored in ``large_counts``.
OVERFLOW = 255


@dataclass(frozen=True)
class KeyCodec:
    """Reversibly encodes ``n_ids`` ids of ``id_bits`` bits each as permuted keys, stored with one row per lane."""

    n_ids: int
    id_bits: int

    @property
    def _ids_by_lane(self) -> list[range]:
        ids_per_lane = 64 // self.id_bits
        return [
            range(start, min(start + ids_per_lane, self.n_ids))
            for start in range(0, self.n_ids, ids_per_lane)
        ]

    @property
    def lane_bits(self) -> list[int]:
        head_bits, *other_bits = (len(ids) * self.id_bits for ids in self._ids_by_lane)
        return [max(head_bits, MIN_HEAD_BITS), *other_bits]

    def _scrambled(self, head: np.ndarray, multipliers: Sequence[int]) -> np.ndarray:
        """Apply a xorshift-multiply permutation to the first lane.

        A xorshift by at least half the width is its own inverse, so passing the inverse multipliers in reverse order
        inverts the permutation.
        """
        bits = self.lane_bits[0]
        shift = np.uint64((bits + 1) // 2)
        mask = np.uint64(2**bits - 1)
        for multiplier in multipliers:
            head = (head ^ (head >> shift)) * np.uint64(multiplier) & mask
        return head ^ (head >> shift)

    def _tweak(self, keys: np.ndarray) -> np.ndarray | np.uint64:
        """Hash the other lanes for mixing into the first, so that n-grams with a common prefix do not cluster."""
        return (
            combine_hashes(*keys[1:]) >> np.uint64(64 - self.lane_bits[0])
            if len(keys) > 1
            else np.uint64(0)
        )

    def keys(self, ids: Sequence[np.ndarray]) -> np.ndarray:
        keys = np.zeros((len(self.lane_bits), len(ids[0])), np.uint64)
        for lane, positions in zip(keys, self._ids_by_lane):
            for offset, position in enumerate(positions):
                lane |= ids[position].astype(np.uint64) << np.uint64(
                    offset * self.id_bits
                )
        keys[0] = self._scrambled(keys[0] ^ self._tweak(keys), MULTIPLIERS)
        return keys

    def ids(self, keys: np.ndarray) -> np.ndarray:
        inverses = [pow(multiplier, -1, 2**64) for multiplier in reversed(MULTIPLIERS)]
        lanes = [self._scrambled(keys[0], inverses) ^ self._tweak(keys), *keys[1:]]
        shifted = [
            lane >> np.uint64(offset * self.id_bits)
            for lane, positions in zip(lanes, self._ids_by_lane)
            for offset in range(len(positions))
        ]
        return (np.array(shifted) & np.uint64(2**self.id_bits - 1)).astype(np.int64)

    def prefixes(self, keys: np.ndarray, n_bits: int) -> np.ndarray:
        """Return the leading ``n_bits`` of each key, which serve as a hash of its n-gram."""
        return (keys[0] >> np.uint64(self.lane_bits[0] - n_bits)).astype(np.int64)


class KeyCounts(NamedTuple):
    """Sorted distinct keys and their counts."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> KeyCounts:
        keys = np.sort(keys) if len(keys) == 1 else keys[:, np.lexsort(keys[::-1])]
        starts, counts = find_runs(*keys)
        return cls(keys[:, starts], counts)

    @classmethod
    def merged(cls, parts: Sequence[KeyCounts]) -> KeyCounts:
        """Sum partial counts by key. The stable sort detects the presorted runs and only has to merge them."""
        keys = np.concatenate([part.keys for part in parts], axis=1)
        order = (
            np.argsort(keys[0], kind="stable")
            if len(keys) == 1
            else np.lexsort(keys[::-1])
        )
        keys = keys[:, order]
        counts = np.concatenate([part.counts for part in parts])[order]
        starts, _ = find_runs(*keys)
        return cls(keys[:, starts], np.add.reduceat(counts, starts))


def _compute_slot_layout(
    n_slots: int, codec: KeyCodec, prefix_bits: int
) -> tuple[int, int, np.ndarray]:
    """Return the quotient and first-lane remainder bit widths, and the indices of the key bytes stored in a slot."""
    head_bits, *other_bits = codec.lane_bits
    quotient_bits = min(n_slots.bit_length(), head_bits - prefix_bits)
    remainder_bits = head_bits - prefix_bits - quotient_bits
    is_stored = np.arange(0, 64, 8) < np.array([remainder_bits, *other_bits])[:, None]
    return quotient_bits, remainder_bits, np.flatnonzero(is_stored)


def _find_set_bits(bitmap: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool))


class QuotientFilter(NamedTuple):
    """Counts for the keys whose leading bits equal ``prefix``, serialized as the fields of one Spark row."""

    prefix: int
    occupied: bytes
    run_ends: bytes
    remainders: bytes
    counters: bytes
    large_counts: bytes

    @classmethod
    def cut(
        cls, key_counts: KeyCounts, codec: KeyCodec, prefix_bits: int
    ) -> Iterator[QuotientFilter]:
        """Partition the keys by their leading ``prefix_bits`` and yield one filter per non-empty partition."""
        prefixes = codec.prefixes(key_counts.keys, prefix_bits)
        for start, n_slots in zip(*(values.tolist() for values in find_runs(prefixes))):
            slots = key_counts.keys[:, start : start + n_slots].T.copy()
            counts = key_counts.counts[start : start + n_slots]
            quotient_bits, remainder_bits, byte_indices = _compute_slot_layout(
                n_slots, codec, prefix_bits
            )
            quotients = (
                slots[:, 0] >> np.uint64(remainder_bits)
                & np.uint64(2**quotient_bits - 1)
            ).astype(np.int64)
            slots[:, 0] &= np.uint64(2**remainder_bits - 1)
            occupied = np.zeros(2**quotient_bits, bool)
            occupied[quotients] = True
            yield cls(
                int(prefixes[start]),
                np.packbits(occupied).tobytes(),
                np.packbits(np.append(quotients[1:] != quotients[:-1], True)).tobytes(),
                slots.view(np.uint8)[:, byte_indices].tobytes(),
                np.minimum(counts, OVERFLOW).astype(np.uint8).tobytes(),
                counts[counts >= OVERFLOW].astype(np.int64).tobytes(),
            )

    def counts(self, codec: KeyCodec, prefix_bits: int) -> KeyCounts:
        """Decode all keys and their counts. The n-th run of slots belongs to the n-th occupied quotient."""
        counts = np.frombuffer(self.counters, np.uint8).astype(np.int64)
        counts[counts == OVERFLOW] = np.frombuffer(self.large_counts, np.int64)
        quotient_bits, remainder_bits, byte_indices = _compute_slot_layout(
            len(counts), codec, prefix_bits
        )
        slots = np.zeros((len(counts), len(codec.lane_bits)), np.uint64)
        slots.view(np.uint8)[:, byte_indices] = np.frombuffer(
            self.remainders, np.uint8
        ).reshape(len(counts), len(byte_indices))
        quotients = np.repeat(
            _find_set_bits(self.occupied),
            np.diff(_find_set_bits(self.run_ends), prepend=-1),
        )
        slots[:, 0] |= (quotients + (self.prefix << quotient_bits)).astype(
            np.uint64
        ) << np.uint64(remainder_bits)
        return KeyCounts(slots.T, counts)
