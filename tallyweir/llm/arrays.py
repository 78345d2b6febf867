"""Array helpers for code that runs on executors. Nested lists are stored as flat values and offsets."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use about twenty times as much memory as the input text.
SLICE_BYTES = 2 << 20


class RaggedArray(NamedTuple):
    """Variable-length lists, where list `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of each value's parent list."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def split(self) -> list[np.ndarray]:
        """Return a view of each list."""
        return [
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        ]

    def sliced(self, row_slice: slice) -> RaggedArray:
        """Return a contiguous slice of the lists."""
        offsets = self.offsets[row_slice.start : row_slice.stop + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def expand(self, lookup_table: RaggedArray) -> RaggedArray:
        """Replace each value with the elements of the list at that index in `lookup_table`."""
        starts = lookup_table.offsets.take(self.values)
        indices = build_ranges(
            starts, lookup_table.offsets.take(self.values + 1) - starts
        )
        return RaggedArray(
            lookup_table.values.take(indices.values), indices.offsets[self.offsets]
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter each list using a boolean mask over the flat values."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def distinct(self) -> RaggedArray:
        """Return a copy with each list sorted and deduplicated."""
        sorted_lists = RaggedArray(self.values.copy(), self.offsets)
        for values in sorted_lists.split():
            values.sort()
        mask = run_start_mask(sorted_lists.values)
        mask[self.offsets[:-1][self.sizes > 0]] = True
        return sorted_lists.where(mask)

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def to_binary(self) -> pa.Array:
        """Encode each list as a binary value, which Spark transfers much faster than a numeric array."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        buffers = [None, offsets.buffers()[1], pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode a column produced by `RaggedArray.to_binary` into one flat array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive lists with the given lengths."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def build_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> RaggedArray:
    """Return the integers `start .. start + size - 1` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return RaggedArray(
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes), offsets
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    bits = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(multiplier)
    bits ^= bits >> np.uint64(31)
    return bits.view(np.int64)


def lookup_indices(values: np.ndarray, lookup_table: np.ndarray) -> np.ndarray:
    """Return the index of each value in a small lookup table, or -1 if it is missing."""
    return (
        pc.index_in(values, pa.array(lookup_table, pa.int64())).fill_null(-1).to_numpy()
    )


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of whole texts. A slice may exceed `max_bytes` by less than the size of its last text."""
    byte_offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    boundaries = np.flatnonzero(run_start_mask(byte_offsets // max_bytes)).tolist()
    return (slice(start, end) for start, end in pairwise([*boundaries, len(texts)]))
