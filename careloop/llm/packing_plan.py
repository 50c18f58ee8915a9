"""Plan which piece lengths to pack into the same sequence, using only a length histogram.

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
Runtime and plan size depend on the window size, not on the number of pieces.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np

# The (piece length, multiplicity) pairs that make up one sequence.
Layout = tuple[tuple[int, int], ...]


def plan_layouts(
    histogram: Mapping[int, int], window: int, depth: int = 3, bins: int = 256
) -> list[tuple[Layout, int]]:
    """Return layouts and their repeat counts, which together cover every piece exactly once.

    Lengths are rounded up into ``bins`` bins. Every combination of at most ``depth`` bins that fills the
    window is a packing strategy. Non-negative least squares fits the strategies' repeat counts to the
    histogram. The counts are rounded, and the remaining pieces are packed by best-fit decreasing.
    """
    bins = min(bins, window)
    remaining = Counter(
        {
            length: count
            for length, count in histogram.items()
            if count and length < window
        }
    )
    lengths_by_bin = defaultdict(list)
    bin_counts = np.zeros(bins)
    for length in sorted(remaining):
        size = -(-length * bins // window)
        lengths_by_bin[size].append(length)
        bin_counts[size - 1] += remaining[length]

    strategies = [
        sizes
        for sizes in _integer_partitions(bins, depth, bins)
        if all(size in lengths_by_bin for size in sizes)
    ]
    packing_matrix = np.zeros((bins, len(strategies)))
    for column, sizes in enumerate(strategies):
        for size in sizes:
            packing_matrix[size - 1, column] += 1
    repeats = np.rint(non_negative_least_squares(packing_matrix, bin_counts)).astype(
        np.int64
    )

    layouts = [(((window, 1),), histogram[window])] if histogram.get(window) else []
    for column in np.flatnonzero(repeats):
        layouts += _apply_strategy(
            strategies[column], int(repeats[column]), lengths_by_bin, remaining
        )
    return _best_fit_decreasing(layouts, +remaining, window)


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the ``x >= 0`` that minimizes ``|matrix @ x - target|``, using the Lawson-Hanson active set method."""
    solution = np.zeros(matrix.shape[1])
    passive_set = np.zeros(0, int)
    tolerance = 1e-9 * np.abs(target).max(initial=1)
    for _ in range(10 * len(target)):
        neg_gradient = (
            target - matrix[:, passive_set] @ solution[passive_set]
        ) @ matrix
        neg_gradient[passive_set] = 0
        if neg_gradient.max(initial=0) <= tolerance:
            break
        passive_set = np.append(passive_set, neg_gradient.argmax())
        while True:
            columns = matrix[:, passive_set]
            current = solution[passive_set]
            unconstrained = np.linalg.solve(
                columns.T @ columns + 1e-12 * np.eye(len(passive_set)), target @ columns
            )
            blocking = np.flatnonzero(unconstrained < 0)
            if not len(blocking):
                break
            # Step toward the unconstrained optimum until a coefficient reaches zero, then drop it from the passive set.
            steps = current[blocking] / (current[blocking] - unconstrained[blocking])
            solution[passive_set] = (
                current + steps.min() * (unconstrained - current)
            ).clip(0)
            solution[passive_set[blocking[steps.argmin()]]] = 0
            passive_set = np.delete(passive_set, blocking[steps.argmin()])
        solution[passive_set] = unconstrained
    return solution


def _integer_partitions(
    total: int, max_parts: int, max_value: int
) -> Iterator[tuple[int, ...]]:
    """Yield all partitions of ``total`` into at most ``max_parts`` non-increasing integers up to ``max_value``."""
    if not total:
        yield ()
    elif max_parts:
        for first in range(min(total, max_value), (total - 1) // max_parts, -1):
            yield from (
                (first, *rest)
                for rest in _integer_partitions(total - first, max_parts - 1, first)
            )


def _apply_strategy(
    sizes: tuple[int, ...],
    repeats: int,
    lengths_by_bin: Mapping[int, list[int]],
    remaining: Counter,
) -> Iterator[tuple[Layout, int]]:
    """Apply a strategy up to ``repeats`` times, consuming actual lengths from ``remaining`` until a bin is exhausted."""
    while repeats:
        selected = Counter()
        for size in sizes:
            length = next(
                (
                    length
                    for length in reversed(lengths_by_bin[size])
                    if remaining[length] > selected[length]
                ),
                None,
            )
            if length is None:
                return
            selected[length] += 1
        count = min(
            repeats,
            *(
                remaining[length] // multiplicity
                for length, multiplicity in selected.items()
            )
        )
        remaining.subtract(
            {length: multiplicity * count for length, multiplicity in selected.items()}
        )
        repeats -= count
        yield tuple(selected.items()), count


def _best_fit_decreasing(
    layouts: list[tuple[Layout, int]], remaining: Counter, window: int
) -> list[tuple[Layout, int]]:
    """Pack the remaining pieces, longest first, into the tightest fit. Identical sequences are filled in bulk."""
    layouts_by_space = [[] for _ in range(window + 1)]
    for layout, count in layouts:
        layouts_by_space[
            window - sum(length * multiplicity for length, multiplicity in layout)
        ].append((layout, count))
    for length, n_pieces in sorted(remaining.items(), reverse=True):
        while n_pieces:
            free_space = next(
                (space for space in range(length, window) if layouts_by_space[space]),
                window,
            )
            layout, count = (
                layouts_by_space[free_space].pop()
                if free_space < window
                else ((), n_pieces)
            )
            multiplicity = min(free_space // length, n_pieces)
            n_filled = min(count, n_pieces // multiplicity)
            layouts_by_space[free_space - multiplicity * length].append(
                ((*layout, (length, multiplicity)), n_filled)
            )
            if layout and n_filled < count:
                layouts_by_space[free_space].append((layout, count - n_filled))
            n_pieces -= n_filled * multiplicity
    return [entry for entries in layouts_by_space for entry in entries]
