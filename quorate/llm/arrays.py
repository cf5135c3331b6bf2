"""NumPy and Arrow idioms for ragged data, used inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the finalizer of SplitMix64."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(*hashes: np.ndarray) -> np.ndarray:
    """One hash for each tuple of hashes, sensitive to their order."""
    total = hashes[0].astype(np.uint64)
    for following in hashes[1:]:
        total *= ODD_MULTIPLIER
        total += following
    return mix64(total)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each group starts if groups of these sizes lie end to end, and where the last one ends."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """The number of its group for every element of groups of these sizes."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """The runs ``start, start + 1, ...`` of the given lengths, end to end."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before in some column."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return differs


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run of equal rows."""
    starts = np.flatnonzero(is_run_start(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge linked groups in place, so that ``roots`` again gives every element the least one of its group."""
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(further := roots[roots], roots):
            roots[:] = further


def to_list_array(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Cut values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def pack_binary_array(
    offsets: np.ndarray, values: np.ndarray, kind: pa.DataType | None = None
) -> pa.Array:
    """The bytes of ``values`` between neighbouring offsets, as binary values or strings, without a copy."""
    bounds = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        kind or pa.binary(), len(offsets) - 1, [None, bounds, pa.py_buffer(values)]
    )


def unpack_binary_array(
    values: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The offsets and the numbers that ``slices`` would turn into these values."""
    wide = values.cast(pa.large_binary())
    wide = wide.combine_chunks() if isinstance(wide, pa.ChunkedArray) else wide
    _, bounds, data = wide.buffers()
    offsets = np.frombuffer(bounds, np.int64)[wide.offset : wide.offset + len(wide) + 1]
    content = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return (offsets - offsets[0]) // content.itemsize, content
