"""An R-tree of count vectors for the task-local similarity join of one tile's shingle sets.

Shingles are hashed into buckets, and each set is represented by its vector of bucket counts. The
sum of the element-wise minima of two vectors is an upper bound on the overlap of their sets. The
same sum against the upper corner of a bounding box bounds the overlap with every set inside it
(Zhang et al., 2017).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

_FANOUT = 8


@dataclass(frozen=True)
class _Box:
    members: np.ndarray
    upper_corner: np.ndarray
    smallest_size: int
    children: list["_Box"]


class CountTree:
    """Count vectors for sets of sorted shingle hashes, with an R-tree over the ``indexed`` sets."""

    def __init__(
        self, sets: list[np.ndarray], indexed: np.ndarray, threshold: Fraction
    ) -> None:
        self._sets = sets
        self._threshold = threshold
        self._sizes = np.array([len(shingles) for shingles in sets])
        # With two shingles per bucket, the similarity upper bound for unrelated sets is about 0.45.
        num_buckets = max(16, int(self._sizes.mean()) // 2)
        counts = [
            np.bincount((s % num_buckets).view(np.int64), minlength=num_buckets)
            for s in sets
        ]
        self._points = np.array(counts, np.min_scalar_type(self._sizes.max()))
        self._root = self._bulk_load(indexed)

    def links(
        self, probes: np.ndarray, labels: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the label pairs to merge so that each probe connects to all similar indexed sets.

        Sets that already share a label are skipped, so a cluster of n near-duplicates takes about
        n comparisons. Every candidate pair that passes the bound is verified on its shingles.
        """
        labels = labels.copy()
        for leaf, leaf_probes in self._search(self._root, probes, labels):
            for member in leaf.members:
                candidates = leaf_probes[labels[leaf_probes] != labels[member]]
                for probe in self._within_bound(
                    candidates, self._points[member], self._sizes[member]
                ):
                    if labels[probe] != labels[member] and self._verify(probe, member):
                        yield int(labels[probe]), int(labels[member])
                        labels[labels == labels[probe]] = labels[member]

    def _bulk_load(self, members: np.ndarray) -> _Box:
        """Build a subtree by splitting the members evenly along the bounding box's longest axis."""
        points, children = self._points[members], []
        upper_corner = points.max(axis=0)
        if len(members) > _FANOUT:
            split_axis = (upper_corner - points.min(axis=0)).argmax()
            sorted_members = members[np.argsort(points[:, split_axis], kind="stable")]
            parts = np.array_split(
                sorted_members, min(_FANOUT, math.ceil(len(members) / _FANOUT))
            )
            children = [self._bulk_load(part) for part in parts]
        return _Box(members, upper_corner, self._sizes[members].min(), children)

    def _search(
        self, box: _Box, probes: np.ndarray, labels: np.ndarray
    ) -> Iterator[tuple[_Box, np.ndarray]]:
        """Yield each leaf under ``box`` with the probes that may be similar to one of its sets."""
        member_labels = labels[box.members]
        if (member_labels == member_labels[0]).all():
            probes = probes[labels[probes] != member_labels[0]]
        probes = self._within_bound(probes, box.upper_corner, box.smallest_size)
        if len(probes) and not box.children:
            yield box, probes
        elif len(probes):
            for child in box.children:
                yield from self._search(child, probes, labels)

    def _within_bound(
        self, probes: np.ndarray, upper_corner: np.ndarray, min_size: int
    ) -> np.ndarray:
        """Return the probes that may match a set bounded by ``upper_corner`` and ``min_size``."""
        if not len(probes):
            return probes
        max_overlap = np.minimum(self._points[probes], upper_corner).sum(
            axis=1, dtype=np.int64
        )
        return probes[
            self._is_similar(
                max_overlap, self._sizes[probes], np.maximum(min_size, max_overlap)
            )
        ]

    def _verify(self, a: int, b: int) -> bool:
        overlap = len(np.intersect1d(self._sets[a], self._sets[b], assume_unique=True))
        return self._is_similar(overlap, self._sizes[a], self._sizes[b])

    def _is_similar(
        self, overlap: np.ndarray, size_a: np.ndarray, size_b: np.ndarray
    ) -> np.ndarray:
        union_size = size_a + size_b - overlap
        return (
            overlap * self._threshold.denominator
            >= union_size * self._threshold.numerator
        )
