"""An R-tree over count vectors for finding pairs of similar sets within a tile.

Tokens are hashed into groups, and each set is represented by its vector of per-group counts. The overlap of two sets
is at most the sum of their vectors' element-wise minima. Using a bounding box's upper corner extends this bound to
every set in the box (Zhang et al., "An Efficient Framework for Exact Set Similarity Search Using Tree Structure
Indexes", 2017).
"""

from collections.abc import Iterator

import numpy as np

from headline_signals.llm.batches import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
)

FANOUT = 16
MIN_GROUPS, MAX_GROUPS = 16, 1024


def count_vectors(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute count vectors for concatenated sets of hashes. About one token per group keeps the bound tight."""
    n_groups = int(np.clip(2 ** int(sizes.mean()).bit_length(), MIN_GROUPS, MAX_GROUPS))
    flat_indices = parent_indices(sizes) * n_groups + (tokens & (n_groups - 1))
    counts = np.bincount(flat_indices, minlength=len(sizes) * n_groups).reshape(
        len(sizes), n_groups
    )
    return counts.astype(np.min_scalar_type(counts.max()))


def _bulk_load_order(points: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Order points for tight bounding boxes by recursively splitting along the widest dimension."""
    if len(members) <= FANOUT:
        return members
    members = members[
        np.argsort(
            points[members, np.ptp(points[members], axis=0).argmax()], kind="stable"
        )
    ]
    split = 2 ** ((len(members) - 1).bit_length() - 1)
    return np.concatenate(
        (
            _bulk_load_order(points, members[:split]),
            _bulk_load_order(points, members[split:]),
        )
    )


class CountTree:
    """A packed R-tree over ``points[members]``. Each node stores its upper corner and minimum set size."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, members: np.ndarray):
        self._members = _bulk_load_order(
            np.column_stack((points, sizes.astype(np.int32))), members
        )
        self._levels = [(points[self._members], sizes[self._members])]
        while len(self._levels[-1][1]) > FANOUT:
            corners, min_sizes = self._levels[-1]
            offsets = np.arange(0, len(min_sizes), FANOUT)
            self._levels.append(
                (
                    np.maximum.reduceat(corners, offsets),
                    np.minimum.reduceat(min_sizes, offsets),
                )
            )

    def search(
        self, point: np.ndarray, size: int, percent: int, is_eligible: np.ndarray
    ) -> np.ndarray:
        """Return eligible members whose Jaccard upper bound with the set at ``point`` is at least ``percent``."""
        nodes = np.zeros(1, np.int64)
        for height in reversed(range(len(self._levels))):
            corners, min_sizes = self._levels[height]
            nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(min_sizes)]
            if height == 0:
                nodes = nodes[is_eligible[self._members[nodes]]]
            max_overlap = np.minimum(corners[nodes], point).sum(axis=1, dtype=np.int64)
            nodes = nodes[
                100 * max_overlap
                >= percent * (size + np.maximum(min_sizes[nodes] - max_overlap, 0))
            ]
        return self._members[nodes]


class Tile:
    """Concatenated sorted sets, with left-side sets compared against right-side sets. A set may be on both sides."""

    def __init__(
        self,
        tokens: np.ndarray,
        sizes: np.ndarray,
        is_left: np.ndarray,
        is_right: np.ndarray,
        percent: int,
    ):
        self._tokens = tokens
        self._sizes = sizes
        self._starts = lengths_to_offsets(sizes)
        self._is_left = is_left
        self._is_right = is_right
        self._percent = percent

    def _overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        probe_tokens = self._tokens[self._starts[probe] : self._starts[probe + 1]]
        candidate_tokens = self._tokens[
            concat_ranges(self._starts[candidates], self._sizes[candidates])
        ]
        return segment_sums(
            probe_tokens.take(
                np.searchsorted(probe_tokens, candidate_tokens), mode="clip"
            )
            == candidate_tokens,
            self._sizes[candidates],
        )

    def links(self, labels: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(probe, matches, overlaps)`` for each left-side set that has verified matches with a different label.

        Each pair is emitted only once.
        """
        if not (self._is_left.any() and self._is_right.any()):
            return
        points = count_vectors(self._tokens, self._sizes)
        tree = CountTree(points, self._sizes, np.flatnonzero(self._is_right))
        is_unvisited = self._is_right.copy()
        for probe in np.flatnonzero(self._is_left):
            is_unvisited[probe] = False
            is_eligible = is_unvisited & (labels != labels[probe])
            size = self._sizes[probe]
            if is_eligible.any() and len(
                candidates := tree.search(
                    points[probe], size, self._percent, is_eligible
                )
            ):
                overlaps = self._overlaps(probe, candidates)
                is_match = 100 * overlaps >= self._percent * (
                    size + self._sizes[candidates] - overlaps
                )
                if is_match.any():
                    yield probe, candidates[is_match], overlaps[is_match]

    def connect(self, labels: np.ndarray) -> np.ndarray:
        """Return the minimum label in each set's connected component. Already connected sets are not compared."""
        labels = labels.copy()
        for probe, matches, _ in self.links(labels):
            merged_labels = np.append(labels[matches], labels[probe])
            labels[np.isin(labels, merged_labels)] = merged_labels.min()
        return labels
