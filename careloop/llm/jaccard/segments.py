"""The pigeonhole index of Deng et al., "An Efficient Partition Based Method for Exact Set Similarity Joins" (2015).

Sets fall into bands by size, and each band hashes the universe of shingles into its own number of
segments. Two sets that differ in at most ``d`` shingles cannot fail ``d + 1`` *tests*, where a
segment's first test is "equal here" and its second "at most one shingle apart here". A set is listed
in its own band under each of its segments and their one-deletion neighbours. It probes the bands of
its possible smaller partners, spending its tests on the segments whose lists are shortest.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from careloop.llm.arrays import (
    GOLDEN_RATIO_64,
    group_sums,
    mix64,
    counts_to_offsets,
    is_run_start,
    counts_to_group_ids,
    slice_by_weight,
    concat_ranges,
    run_offsets,
)

ENTRY_DTYPE = np.dtype([("signature", "u8"), ("cluster", "i8"), ("slack", "i8")])

_WHOLE, _SHORTENED, _SINGLE = range(3)
_ANCHORS_PER_BAND = 4
# A list that may have more than two to this power entries is split.
_LIST_BITS = 18


class JaccardThreshold:
    """A Jaccard threshold in exact integer arithmetic, with the size bands that follow from it."""

    def __init__(self, similarity: float):
        ratio = Fraction(similarity).limit_denominator(1000)
        if not 0 < ratio <= 1:
            raise ValueError(
                f"the similarity must be above 0 and at most 1, not {similarity}"
            )
        self.above = ratio.numerator
        self.below = ratio.denominator
        self.slack_per_shingle = self.above + self.below
        starts = [1]
        while starts[-1] < 2**31:
            starts.append(int(starts[-1] / min(ratio, Fraction(4, 5))) + 1)
        self.band_starts = np.array(starts)
        self.band_segments = (
            self.band_starts * (self.below - self.above) // self.above + 1
        )

    def is_met(self, shared, first_size, second_size):
        """Whether two sets link. Takes numbers, arrays or columns."""
        return (
            shared * self.slack_per_shingle >= (first_size + second_size) * self.above
        )

    def least_shared(self, sizes: np.ndarray) -> np.ndarray:
        """How many shingles a set has in common with any partner, which is also that partner's least size."""
        return -(-sizes * self.above // self.below)

    def slack(self, sizes: np.ndarray, unshared: np.ndarray | int) -> np.ndarray:
        """A set's part of the differences that a linked pair may have, less its shingles that no other set has."""
        return sizes * (self.below - self.above) - unshared * self.slack_per_shingle

    def band(self, sizes: np.ndarray) -> np.ndarray:
        """The number of each size's band."""
        return np.searchsorted(self.band_starts, sizes, "right") - 1


@dataclass(frozen=True)
class SharedShingleSets:
    """Sets reduced to the shingles that other sets have too. A *frequency* is the base-2 log of a count, rounded up."""

    sizes: np.ndarray
    shingles: np.ndarray
    frequencies: np.ndarray
    offsets: np.ndarray


class Segments:
    """The non-empty segments of some sets. A *view* is one set as one band partitions it."""

    def __init__(self, sets: SharedShingleSets, threshold: JaccardThreshold):
        self._threshold = threshold
        self._set_count = len(sets.sizes)
        own = threshold.band(sets.sizes)
        lowest = threshold.band(threshold.least_shared(sets.sizes))
        self._set = counts_to_group_ids(own - lowest + 1)
        self._band = concat_ranges(lowest, own - lowest + 1)
        sizes = sets.sizes[self._set]
        counts = np.diff(sets.offsets)[self._set]
        self._slack = threshold.slack(sizes, sizes - counts)
        self._is_listed = (self._band == own[self._set]) & (self._slack >= 0)
        largest_partner = np.minimum(sizes, threshold.band_starts[self._band + 1] - 1)
        self._tests = (
            self._slack + threshold.slack(largest_partner, 0)
        ) // threshold.slack_per_shingle + 1

        self._view, at = counts_to_group_ids(counts), concat_ranges(
            sets.offsets[self._set], counts
        )
        widths = threshold.band_segments[self._band]
        segment = (
            counts_to_offsets(widths)[self._view]
            + sets.shingles[at].view(np.int64) % widths[self._view]
        )
        rarest_first = np.argsort(segment << 8 | sets.frequencies[at])
        self._shingles = sets.shingles[at[rarest_first]]
        self._frequencies = sets.frequencies[at[rarest_first]]
        bounds = run_offsets(segment[rarest_first])
        self._starts, self._lengths, self._sums = (
            bounds[:-1],
            np.diff(bounds),
            group_sums(self._shingles, bounds),
        )

        # Empty subsets would match between unrelated sets, so no test uses them. The rare view that then
        # has too few tests probes single shingles instead.
        available = np.bincount(
            self._view[self._starts], np.minimum(self._lengths, 2), len(self._set)
        )
        self._is_crowded = available < self._tests

    def crowded_bands(self) -> tuple[np.ndarray, np.ndarray]:
        """Per set, the bands that must list single shingles for it; as items and offsets."""
        return self._band[self._is_crowded], self._set_offsets(
            np.flatnonzero(self._is_crowded)
        )

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Per set, a few segments that its near copies are likely to choose too; as signatures and offsets."""
        views, signatures, _ = self._whole(np.arange(len(self._starts)), _WHOLE)
        chosen = np.lexsort((signatures, self._lengths < 2, views))[
            concat_ranges(0, np.bincount(views)) < _ANCHORS_PER_BAND
        ]
        return signatures[chosen].view(np.int64), self._set_offsets(views[chosen])

    def listings(self, clusters: np.ndarray, crowded_bands: list[int]) -> np.ndarray:
        """The index entries of the sets, under the ids of their clusters."""
        listed = np.flatnonzero(self._is_listed[self._view[self._starts]])
        singly = np.flatnonzero(
            (self._is_listed & np.isin(self._band, crowded_bands))[self._view]
        )
        longer = listed[self._lengths[listed] > 1]
        parts = (
            self._whole(listed, _WHOLE),
            self._shortened(longer, _SHORTENED),
            self._single(singly),
        )
        views, signatures, frequencies = map(np.concatenate, zip(*parts, strict=True))
        entries, splits = _build_entries(
            signatures, clusters[self._set[views]], self._slack[views], frequencies
        )
        entries["signature"] += (
            mix64(entries["cluster"].view(np.uint64))
            % splits.view(np.uint64)
            * GOLDEN_RATIO_64
        )
        return entries

    def probes(self, clusters: np.ndarray) -> np.ndarray:
        """The lookups of the sets. Each has the slack that is left if all cheaper tests have failed."""
        segments, is_second, failed = self._allocate_tests()
        doubled, singly, failed_singly = (
            segments[is_second],
            *self._allocate_single_shingles(),
        )
        parts = (
            (*self._whole(segments[~is_second], _WHOLE), failed[~is_second]),
            (*self._whole(doubled, _SHORTENED), failed[is_second]),
            (
                *self._shortened(doubled, _WHOLE),
                np.repeat(failed[is_second], self._lengths[doubled]),
            ),
            (*self._single(singly), failed_singly),
        )
        views, signatures, frequencies, failed = map(
            np.concatenate, zip(*parts, strict=True)
        )
        slack = self._slack[views] - failed * self._threshold.slack_per_shingle
        entries, splits = _build_entries(
            signatures, clusters[self._set[views]], slack, frequencies
        )
        entries = np.repeat(entries, splits)
        entries["signature"] += (
            concat_ranges(0, splits).view(np.uint64) * GOLDEN_RATIO_64
        )
        return entries

    def _allocate_tests(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each view's cheapest tests: their segments, whether they are second tests, and their places by cost.

        No list is longer than the count of its subset's rarest shingle, and larger subsets are rarer.
        A second test never costs less than the first, so taking the cheapest is the best allocation.
        """
        segments = np.concatenate(
            [np.arange(len(self._starts)), np.flatnonzero(self._lengths > 1)]
        )
        is_second = np.arange(len(segments)) >= len(self._starts)
        rarest = self._starts[segments] + is_second
        costs = (
            self._frequencies[rarest].astype(np.int64) * 16
            - np.minimum(self._lengths[segments], 14)
            + is_second
        )
        chosen, places = self._cheapest(self._view[rarest], costs, ~self._is_crowded)
        return segments[chosen], is_second[chosen], places

    def _allocate_single_shingles(self) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero(self._is_crowded[self._view])
        chosen, places = self._cheapest(
            self._view[at], self._frequencies[at], self._is_crowded
        )
        return at[chosen], places

    def _cheapest(
        self, views: np.ndarray, costs: np.ndarray, takes_part: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(views * 2**12 + costs)
        places = concat_ranges(0, np.bincount(views))
        needed = places < (self._tests * takes_part)[views[order]]
        return order[needed], places[needed]

    def _whole(
        self, segments: np.ndarray, kind: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self._subsets(self._sums[segments], self._starts[segments], kind)

    def _shortened(
        self, segments: np.ndarray, kind: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts = self._starts[segments]
        lengths = self._lengths[segments]
        deleted = concat_ranges(starts, lengths)
        first = np.repeat(starts, lengths)
        sums = np.repeat(self._sums[segments], lengths) - self._shingles[deleted]
        return self._subsets(sums, first + (deleted == first), kind)

    def _single(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self._subsets(self._shingles[at], at, _SINGLE)

    def _subsets(
        self, sums: np.ndarray, rarest: np.ndarray, kind: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The views, signatures and frequencies of subsets, given their sums and their rarest shingles' places."""
        views = self._view[rarest]
        return (
            views,
            mix64(
                sums + (3 * self._band[views] + kind).view(np.uint64) * GOLDEN_RATIO_64
            ),
            self._frequencies[rarest],
        )

    def _set_offsets(self, views: np.ndarray) -> np.ndarray:
        return counts_to_offsets(
            np.bincount(self._set[views], minlength=self._set_count)
        )


def find_matching_clusters(
    listings: np.ndarray, probes: np.ndarray
) -> Iterator[np.ndarray]:
    """Pairs of different clusters, lower id first, where a probe meets a listing and their slack suffices."""
    listings, probes = (
        listings[_max_slack_indices(listings)],
        probes[_max_slack_indices(probes)],
    )
    signatures, lists = np.unique(listings["signature"], return_inverse=True)
    span = int(listings["slack"].max(initial=0)) + 1
    keys = lists * span + listings["slack"]
    order = np.argsort(keys)
    keys = keys[order]
    clusters = listings["cluster"][order]

    probes = probes[np.argsort(probes["signature"])]
    found, after = (
        np.searchsorted(signatures, probes["signature"], side)
        for side in ("left", "right")
    )
    starts = np.searchsorted(keys, found * span + (-probes["slack"]).clip(0))
    counts = (np.searchsorted(keys, after * span) - starts).clip(0)
    for part in slice_by_weight(counts, 2**20):
        probing = np.repeat(probes["cluster"][part], counts[part])
        pairs = np.stack([probing, clusters[concat_ranges(starts[part], counts[part])]])
        pairs = np.sort(pairs[:, pairs[0] != pairs[1]], axis=0)
        pairs = pairs[:, np.lexsort(pairs)]
        yield pairs[:, is_run_start(*pairs)]


def _build_entries(
    signatures: np.ndarray,
    clusters: np.ndarray,
    slack: np.ndarray,
    frequencies: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """One entry per cluster and signature, and the number of parts into which its list is split."""
    entries = np.empty(len(signatures), ENTRY_DTYPE)
    entries["signature"], entries["cluster"], entries["slack"] = (
        signatures,
        clusters,
        slack,
    )
    kept = _max_slack_indices(entries)
    return entries[kept], 1 << (frequencies[kept].astype(np.int64) - _LIST_BITS).clip(0)


def _max_slack_indices(entries: np.ndarray) -> np.ndarray:
    """The place of the entry with the most slack, for each cluster and signature."""
    order = np.argsort(entries["signature"])
    shared = ~is_run_start(entries["signature"][order])
    shared[:-1] |= shared[1:].copy()
    rivals = order[shared]
    rivals = rivals[
        np.lexsort(
            (
                -entries["slack"][rivals],
                entries["cluster"][rivals],
                entries["signature"][rivals],
            )
        )
    ]
    is_kept = np.ones(len(entries), bool)
    is_kept[rivals] = is_run_start(
        entries["signature"][rivals], entries["cluster"][rivals]
    )
    return np.flatnonzero(is_kept)
