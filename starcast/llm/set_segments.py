"""The pigeonhole filter for set similarity (Deng et al., "An Efficient Partition Based Method for Exact Set
Similarity Joins").

The hash space is partitioned into segments, with more segments for larger size bands. If two sets differ
in at most H elements, and H + 1 units are allocated across the segments, then some segment differs in
fewer elements than it has units. With at most two units per segment, that segment is either equal in both
sets or becomes equal after deleting one element. Each set is therefore indexed by its segments and their
one-element deletions, and probes with the allocation that yields the fewest candidates.
"""

from dataclasses import dataclass

import numpy as np

from starcast.functions.arrays import (
    GOLDEN_RATIO_64,
    list_sums,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)


def max_distance(size: np.ndarray, percent: int) -> np.ndarray:
    """Return the maximum symmetric difference between a set of ``size`` and one at least ``percent`` similar."""
    return size * (100 - percent) // percent


def size_band(size: np.ndarray) -> np.ndarray:
    """Return the size band, defined as the bit length of ``size``."""
    return np.frexp(size)[1].astype(np.int64)


@dataclass(frozen=True)
class Segments:
    """A batch of sets, each segmented once for every size band that could contain a similar set.

    Attributes:
        units: Number of units that each set must allocate.
        wholes: Signature of each segment, derived from its elements, index and band.
        set_of_segment: Index of the set that each segment belongs to.
        is_home: Whether each segment is in its set's own size band, which is the band used for probing.
        deletions: For each element and band, the signature of its segment with that element removed.
        segment_offsets: Start offset of each segment in ``deletions``.
    """

    units: np.ndarray
    wholes: np.ndarray
    set_of_segment: np.ndarray
    is_home: np.ndarray
    deletions: np.ndarray
    segment_offsets: np.ndarray

    @classmethod
    def of(cls, elements: np.ndarray, offsets: np.ndarray, percent: int) -> "Segments":
        """Build segments from the concatenated sorted hashes of non-empty sets."""
        sizes = np.diff(offsets)
        min_band = size_band(-(-sizes * percent // 100))
        max_band = size_band(sizes * 100 // percent)
        set_idx = parent_indices(max_band - min_band + 1)
        band = concat_ranges(min_band, max_band - min_band + 1)
        n_segments = max_distance(2**band - 1, percent) + 1

        hashes = elements[concat_ranges(offsets[set_idx], sizes[set_idx])]
        segment_idx = (hashes >> 32).view(np.int64) * np.repeat(
            n_segments, sizes[set_idx]
        ) >> 32
        segment_idx += np.repeat(lengths_to_offsets(n_segments)[:-1], sizes[set_idx])
        segment_offsets = lengths_to_offsets(
            np.bincount(segment_idx, minlength=n_segments.sum())
        )
        # Sum the hashes so that an element can be deleted by subtracting its hash.
        hashes = mix64(hashes)
        sums = list_sums(hashes, segment_offsets) + mix64(
            concat_ranges(band << 32, n_segments).view(np.uint64) * GOLDEN_RATIO_64
        )
        return cls(
            max_distance(sizes, percent) + 1,
            mix64(sums),
            np.repeat(set_idx, n_segments),
            np.repeat(band == size_band(sizes)[set_idx], n_segments),
            mix64(sums[segment_idx] - hashes),
            segment_offsets,
        )

    def signatures(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all signatures and a one-hot encoding of their kind: whole segment or deletion."""
        kinds = np.repeat(
            np.eye(2, dtype=np.int8), [len(self.wholes), len(self.deletions)], axis=0
        )
        return np.concatenate([self.wholes, self.deletions]), kinds

    def buckets(self, totals: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], ...]:
        """Return the buckets that the sets probe and those they are indexed in, each with its set index.

        A bucket key is the signature for a whole segment, or its bitwise complement for a deletion. Buckets
        that cannot produce a candidate pair are omitted.

        Args:
            totals: Corpus-wide counts for each of :meth:`signatures`, as a whole segment and as a deletion.
        """
        n = len(self.wholes)
        n_equal = totals[:n, 0] - 1
        n_longer = totals[:n, 1]
        n_shorter = totals[n:, 0]
        units = self._allocate(
            n_equal, n_longer + list_sums(n_shorter, self.segment_offsets)
        )
        segment_idx = parent_indices(np.diff(self.segment_offsets))
        whole_set_idx = self.set_of_segment
        deletion_set_idx = self.set_of_segment[segment_idx]
        probes = [
            (self.wholes, whole_set_idx, (units > 0) & (n_equal > 0)),
            (~self.wholes, whole_set_idx, (units == 2) & (n_longer > 0)),
            (
                self.deletions,
                deletion_set_idx,
                (units[segment_idx] == 2) & (n_shorter > 0),
            ),
        ]
        postings = [
            (self.wholes, whole_set_idx, n_equal + n_longer > 0),
            (~self.deletions, deletion_set_idx, n_shorter > 0),
        ]
        return _select_signatures(probes), _select_signatures(postings)

    def typicality(self, totals: np.ndarray) -> np.ndarray:
        """Return the mean log corpus frequency of each set's segments, weighted by segment size."""
        sizes = np.diff(self.segment_offsets)
        log_freq_sums = np.bincount(
            self.set_of_segment, sizes * np.log(totals[: len(sizes), 0])
        )
        return (log_freq_sums / np.bincount(self.set_of_segment, sizes)).astype(
            np.float32
        )

    def _allocate(self, first_cost: np.ndarray, second_cost: np.ndarray) -> np.ndarray:
        """Allocate units to segments, given the number of candidates added by each one's first and second unit.

        The cheapest units are selected. If a second unit is cheaper than the first, both use their mean cost.
        """
        probe_segments = np.flatnonzero(self.is_home)
        first_cost = first_cost[probe_segments]
        second_cost = second_cost[probe_segments]
        costs = np.column_stack(
            [
                first_cost + np.minimum(first_cost, second_cost),
                second_cost + np.maximum(first_cost, second_cost),
            ]
        ).ravel()
        set_idx = np.repeat(self.set_of_segment[probe_segments], 2)
        cheapest = np.lexsort([costs, set_idx])[
            concat_ranges(lengths_to_offsets(np.bincount(set_idx))[:-1], self.units)
        ]
        return np.bincount(probe_segments[cheapest // 2], minlength=len(self.wholes))


def _select_signatures(
    groups: list[tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    buckets = np.concatenate([signatures[mask] for signatures, _, mask in groups])
    return buckets.view(np.int64), np.concatenate(
        [set_idx[mask] for _, set_idx, mask in groups]
    )
