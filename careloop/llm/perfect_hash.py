"""Minimal perfect hashing using the hash-and-displace algorithm."""

from itertools import count

import numpy as np

from careloop.llm.arrays import GOLDEN_RATIO_64, mix64


class PerfectHash:
    """Maps ``n`` distinct 64-bit keys onto ``n`` slots without collisions, so a lookup is a single probe.

    Keys are hashed into buckets. A bucket with several keys stores the first *pilot* value for which they
    all hash to free slots. A singleton bucket stores a free slot directly, encoded as a negative number.
    """

    def __init__(self, keys: np.ndarray):
        if not len(keys) or len(np.unique(keys)) < len(keys):
            raise ValueError(
                "the keys must be distinct, and there must be at least one"
            )
        self._keys = keys
        self._pilots = np.zeros(len(keys), np.int64)
        self._key_in_slot = np.full(len(keys), -1)

        buckets = self._reduce(keys * GOLDEN_RATIO_64)
        bucket_sizes = np.bincount(buckets)[buckets]
        bucket_order = np.argsort(buckets)
        for size in range(bucket_sizes.max(), 1, -1):
            self._displace(
                bucket_order[bucket_sizes[bucket_order] == size].reshape(-1, size),
                buckets,
            )
        singletons = np.flatnonzero(bucket_sizes == 1)
        free_slots = np.flatnonzero(self._key_in_slot < 0)
        self._pilots[buckets[singletons]], self._key_in_slot[free_slots] = (
            ~free_slots,
            singletons,
        )

    def find(self, values: np.ndarray) -> np.ndarray:
        """Return the index of each value in the keys, or -1 if it is not found."""
        pilots = self._pilots[self._reduce(values * GOLDEN_RATIO_64)]
        indices = self._key_in_slot[
            np.where(pilots < 0, ~pilots, self._slots(values, pilots))
        ]
        return np.where(self._keys[indices] == values, indices, -1)

    def _displace(self, pending: np.ndarray, buckets: np.ndarray) -> None:
        """Assign slots to equal-sized buckets (rows of key indices), trying each pilot on all pending buckets at once."""
        for pilot in count():
            if not len(pending):
                return
            slots = self._slots(self._keys[pending], np.array([pilot]))
            is_available = (self._key_in_slot[slots] < 0) & (
                np.bincount(slots.ravel())[slots] == 1
            )
            is_assigned = is_available.all(axis=1)
            self._key_in_slot[slots[is_assigned]] = pending[is_assigned]
            self._pilots[buckets[pending[is_assigned, 0]]] = pilot
            pending = pending[~is_assigned]

    def _slots(self, values: np.ndarray, pilots: np.ndarray) -> np.ndarray:
        return self._reduce(mix64(values + pilots.view(np.uint64) * GOLDEN_RATIO_64))

    def _reduce(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * np.uint64(len(self._keys)) >> 32).view(np.int64)
