"""Compute the longest common subsequence (LCS) of two lists of lines in linear space."""

from collections.abc import Hashable, Sequence

import numpy as np


def longest_common_subsequence(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence of ``left`` and ``right``."""
    right_lines, codes = set(right), {}
    indices = [i for i, line in enumerate(left) if line in right_lines]
    left_codes = np.array([codes.setdefault(left[i], len(codes)) for i in indices])
    right_codes = np.array([codes[line] for line in right if line in codes])
    return [indices[i] for i in _align(left_codes, right_codes, 0)]


def _align(left: np.ndarray, right: np.ndarray, offset: int) -> list[int]:
    """Match the common prefix and suffix, then recursively split the rest using Hirschberg's algorithm."""
    prefix_len = _common_prefix_length(left, right)
    left = left[prefix_len:]
    right = right[prefix_len:]
    start = offset + prefix_len
    suffix_len = _common_prefix_length(left[::-1], right[::-1])
    left = left[: len(left) - suffix_len]
    right = right[: len(right) - suffix_len]
    if len(left) < 2 or not len(right):
        middle = [start] if len(left) and left[0] in right else []
    else:
        half = len(left) // 2
        split = np.argmax(
            _lengths(left[:half], right)
            + _lengths(left[half:][::-1], right[::-1])[::-1]
        )
        middle = _align(left[:half], right[:split], start) + _align(
            left[half:], right[split:], start + half
        )
    return [
        *range(offset, start),
        *middle,
        *range(start + len(left), start + len(left) + suffix_len),
    ]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    size = min(len(left), len(right))
    return int(np.append(left[:size] != right[:size], True).argmax())


def _lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``left`` with each prefix of ``right``."""
    row = np.zeros(len(right) + 1, np.int32)
    for code in left:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (right == code)))
    return row
