"""SimHash fingerprints of sliding word windows, and an index for exact Hamming radius search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tallyweir.llm.arrays import sizes_to_offsets, build_ranges

_BLOCKS, _BLOCK_VALUES = 4, 1 << 16
# Sized so that the bit votes for one batch fit in the CPU cache.
_WORD_BATCH_SIZE = 4096
_PROBE_BATCH_SIZE = 32_768


def window_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, sizes: list[int]
) -> dict[int, np.ndarray]:
    """Compute the 64-bit SimHash of every sliding window of weighted words, keyed by window size."""
    fingerprints = {
        size: np.empty(max(len(hashes) - size + 1, 0), np.uint64) for size in sizes
    }
    max_weight = int(weights.max(initial=1))
    max_size = max(sizes)
    batch_size = max(_WORD_BATCH_SIZE, max_size)
    for start in range(0, len(hashes), batch_size):
        word_slice = slice(start, start + batch_size + max_size - 1)
        bits = (
            np.unpackbits(hashes[word_slice].view(np.uint8))
            .view(np.int8)
            .reshape(-1, 64)
        )
        votes = {1: (bits + bits - 1) * weights[word_slice, None]}
        for size, output in fingerprints.items():
            if count := len(output[start : start + batch_size]):
                majority = _sum_window_votes(votes, size, max_weight)[:count] > 0
                output[start : start + batch_size] = np.packbits(majority).view(
                    np.uint64
                )
    return fingerprints


def _sum_window_votes(
    votes: dict[int, np.ndarray], size: int, max_weight: int
) -> np.ndarray:
    """Sum the bit votes of each window by adding two shorter windows, memoizing in `votes` for reuse across sizes."""
    if size not in votes:
        split = 1 << (size - 1).bit_length() - 1
        left = _sum_window_votes(votes, split, max_weight)
        right = _sum_window_votes(votes, size - split, max_weight)[split:]
        votes[size] = np.add(
            left[: len(right)], right, dtype=np.min_scalar_type(-size * max_weight - 1)
        )
    return votes[size]


class HammingIndex:
    """Multi-index hashing, based on Norouzi, Punjani and Fleet (2012).

    Two fingerprints at most `radius` bits apart differ by at most (radius - i) // 4 bits in the i-th of their
    four 16-bit blocks, for some i. Each fingerprint is indexed under all such variants of each block, so four
    lookups find every match. Buckets store the fingerprints inline, so a probe scans each bucket sequentially.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._radius, self._tables = radius, []
        popcounts = np.bitwise_count(np.arange(_BLOCK_VALUES))
        for block_index, block in enumerate(
            fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
        ):
            flip_masks = np.flatnonzero(
                popcounts <= max(radius - block_index, 0) // _BLOCKS
            ).astype(np.uint16)
            variants = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(variants, minlength=_BLOCK_VALUES)
            ids = (np.argsort(variants, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append(
                (
                    counts > 0,
                    sizes_to_offsets(counts).astype(np.int32),
                    ids,
                    fingerprints[ids],
                )
            )

    def neighbours(self, probes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (probe indices, fingerprint indices) for all pairs within the radius. Pairs may be duplicated."""
        for start in range(0, len(probes), _PROBE_BATCH_SIZE):
            batch = probes[start : start + _PROBE_BATCH_SIZE]
            blocks = batch.view(np.uint16).reshape(-1, _BLOCKS).T
            for block, (is_occupied, offsets, ids, fingerprints) in zip(
                blocks, self._tables, strict=True
            ):
                hits = np.flatnonzero(is_occupied.take(block))
                buckets = block[hits].astype(np.intp)
                bucket_starts = offsets.take(buckets)
                sizes = offsets[1:].take(buckets) - bucket_starts
                slots = build_ranges(bucket_starts, sizes)
                distances = np.bitwise_count(
                    np.repeat(batch.take(hits), sizes) ^ fingerprints.take(slots.values)
                )
                if len(matches := np.flatnonzero(distances <= self._radius)):
                    yield start + hits[
                        np.searchsorted(slots.offsets, matches, "right") - 1
                    ], ids[slots.values[matches]]
