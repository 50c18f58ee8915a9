"""Apply byte pair encoding (BPE) merges to pre-tokens: lowest rank first, and leftmost on ties.

A pre-token's symbols form a doubly linked list over its byte positions, and a min-heap holds the candidate
merges of adjacent symbols, so encoding ``n`` bytes takes ``O(n log n)`` time.
"""

from heapq import heapify, heappop, heappush

import numpy as np

from careloop.llm.arrays import counts_to_offsets, concat_ranges
from careloop.llm.perfect_hash import PerfectHash

# Pre-tokens that fit these widths, with one padding slot at each end, are merged in vectorized batches.
_WIDTHS = (8, 16, 32, 64, 128)
_NO_TOKEN = -1
_NO_MERGE = 2**31


class BpeMerger:
    """Applies the BPE merges defined by a mapping from token bytes to rank. A token's rank is also its id."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        # Sentinel: lookups of pairs that are not in the table resolve to the last entry.
        merges[_NO_TOKEN] = _NO_MERGE
        self._pairs = PerfectHash(np.fromiter(merges, np.int64).view(np.uint64))
        self._merged = np.fromiter(merges.values(), np.int64)

    def merge(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated pre-tokens and return their token ids and offsets."""
        lengths = np.diff(offsets)
        token_ids = np.full(len(data), _NO_TOKEN, np.int32)
        length_buckets = np.searchsorted(_WIDTHS, lengths + 2)
        for bucket in np.unique(length_buckets[length_buckets < len(_WIDTHS)]):
            positions = concat_ranges(
                offsets[:-1][length_buckets == bucket],
                lengths[length_buckets == bucket],
            )
            token_ids[positions] = self._merge_side_by_side(
                data[positions], lengths[length_buckets == bucket], _WIDTHS[bucket]
            )
        for i in np.flatnonzero(length_buckets == len(_WIDTHS)):
            ids = self._merge_long(data[offsets[i] : offsets[i + 1]].tobytes())
            token_ids[offsets[i] : offsets[i] + len(ids)] = ids
        return (
            token_ids[token_ids != _NO_TOKEN],
            counts_to_offsets(token_ids != _NO_TOKEN)[offsets],
        )

    def _merge_side_by_side(
        self, data: np.ndarray, lengths: np.ndarray, width: int
    ) -> np.ndarray:
        """Return the id of the token starting at each byte. Each iteration pops from all pre-tokens' heaps at once.

        Each heap is an array-backed tournament tree, in which a node holds the minimum of its children. Its
        leaves are the candidate merges of each symbol with the next, keyed by rank and then by position.
        """
        row_starts = np.arange(len(lengths)) * width
        byte_slots = concat_ranges(row_starts + 1, lengths)
        slots = np.arange(len(lengths) * width)
        ids = np.full(len(slots), _NO_TOKEN)
        next_pos = slots + 1
        prev_pos = slots - 1
        ids[byte_slots] = self._byte_ids[data]

        def get_merge_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return (
                self._merged[
                    self._pairs.find((ids[left] << 32 | ids[right]).view(np.uint64))
                ]
                << 31
                | left
            )

        def update_leaves(positions: np.ndarray, keys: np.ndarray | int) -> None:
            base = 2 * row_starts
            node = width + positions - row_starts
            for _ in range(width.bit_length() - 1):
                heaps[base + node] = keys
                keys = np.minimum(keys, heaps[base + (node ^ 1)])
                node >>= 1
            heaps[base + 1] = keys

        heaps = np.full(2 * len(slots), _NO_MERGE << 31)
        heaps[byte_slots + (byte_slots & -width) + width] = get_merge_keys(
            byte_slots, byte_slots + 1
        )
        trees = heaps.reshape(-1, 2 * width)
        for level_size in (width >> shift for shift in range(1, width.bit_length())):
            children = trees[:, 2 * level_size : 4 * level_size]
            trees[:, level_size : 2 * level_size] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        while len(
            row_starts := row_starts[heaps[2 * row_starts + 1] >> 31 < _NO_MERGE]
        ):
            rank, start = np.divmod(heaps[2 * row_starts + 1], 2**31)
            prev_start = prev_pos[start]
            middle = next_pos[start]
            end = next_pos[middle]
            ids[start], ids[middle], next_pos[start], prev_pos[end] = (
                rank,
                _NO_TOKEN,
                end,
                start,
            )
            update_leaves(middle, _NO_MERGE << 31)
            update_leaves(start, get_merge_keys(start, end))
            update_leaves(prev_start, get_merge_keys(prev_start, start))
        return ids[byte_slots]

    def _merge_long(self, pretoken: bytes) -> list[int]:
        """Encode one pre-token. A heap entry ``(rank, start, end)`` is stale unless it spans exactly two symbols."""
        size, get_rank = len(pretoken), self._ranks.get
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(pretoken[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = next_pos[start]
            if middle >= end or next_pos[middle] != end:
                continue
            next_pos[start], next_pos[middle], prev_pos[end] = end, size, start
            if (
                start
                and (rank := get_rank(pretoken[prev_pos[start] : end])) is not None
            ):
                heappush(heap, (rank, prev_pos[start], end))
            if (
                end < size
                and (rank := get_rank(pretoken[start : next_pos[end]])) is not None
            ):
                heappush(heap, (rank, start, next_pos[end]))

        ids, start = [], 0
        while start < size:
            ids.append(self._ranks[pretoken[start : next_pos[start]]])
            start = next_pos[start]
        return ids
