"""Vectorized 64-bit hashing of byte spans and word windows, and lookups in sorted hash arrays."""

import numpy as np

from headline_signals.llm.batches import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each offset of a byte array as a little-endian integer."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Hash each ``data[start:end]`` span. Different seeds give independent hashes."""
    blocks = uint64_windows(data)
    lengths = ends - starts
    salt = mix64(np.array([seed + 1], np.uint64))
    hashes = mix64(
        (blocks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]) ^ salt
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) // 8
    span_idx = long_spans[parent_indices(n_extra_blocks)]
    block_idx = concat_ranges(1, n_extra_blocks)
    offsets = starts[span_idx] + 8 * block_idx
    block_hashes = mix64(
        (blocks[offsets] & LOW_BYTE_MASKS[np.minimum(ends[span_idx] - offsets, 8)])
        ^ salt
    )
    hashes[long_spans] += segment_sums(
        mix64(block_hashes + block_idx.astype(np.uint64) * GOLDEN_RATIO_64),
        n_extra_blocks,
        np.uint64,
    )
    return hashes


def hash_windows(
    word_hashes: np.ndarray, n_words: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each sliding window of ``width`` words, and the window count per text.

    A text with fewer than ``width`` words has one window, or none if it has no words.
    """
    offsets = lengths_to_offsets(n_words + width - 1)
    padded = np.zeros(offsets[-1] + width - 1, np.uint64)
    padded[concat_ranges(offsets[:-1], n_words)] = word_hashes
    rolling_hashes = np.zeros(offsets[-1], np.uint64)
    for i in range(width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[i : i + len(rolling_hashes)]
    n_windows = np.where(n_words >= width, n_words - width + 1, n_words > 0)
    return mix64(rolling_hashes[concat_ranges(offsets[:-1], n_windows)]), n_windows


class SortedHashIndex:
    """Index over an ascending array of hashes, bucketed by leading bits since hashes are uniformly distributed."""

    def __init__(self, hashes: np.ndarray):
        prefix_bits = min(len(hashes).bit_length() + 1, 22)
        self._hashes = hashes
        self._shift = np.uint64(64 - prefix_bits)
        self._first = np.arange(2**prefix_bits, dtype=np.int32)
        for buckets in np.array_split(self._first, 2 ** max(prefix_bits - 17, 0)):
            buckets[:] = np.searchsorted(
                hashes, buckets.astype(np.uint64) << self._shift
            )

    def find(self, queries: np.ndarray) -> np.ndarray:
        """Return the position of each query hash, or -1 if it is not found."""
        if not len(self._hashes):
            return np.full(len(queries), -1)
        positions = self._first[(queries >> self._shift).view(np.int64)].astype(
            np.int64
        )
        current_hashes = self._hashes.take(positions, mode="clip")
        pending = np.flatnonzero(
            (current_hashes < queries) & (queries <= self._hashes[-1])
        )
        while len(pending):
            positions[pending] = next_positions = positions[pending] + 1
            current_hashes[pending] = next_hashes = self._hashes[next_positions]
            pending = pending[next_hashes < queries[pending]]
        positions[current_hashes != queries] = -1
        return positions
