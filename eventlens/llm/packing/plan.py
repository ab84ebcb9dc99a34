"""Plan which piece lengths share a sequence, using only the length histogram.

Implements the non-negative least-squares packing of Krell et al., "Efficient Sequence Packing
without Cross-contamination" (2021). The cost depends on the window size, not the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A layout of (length, piece count) runs with `room` free tokens, used `sequences` times."""

    room: int
    runs: tuple[tuple[int, int], ...]
    sequences: int


def integer_partitions(
    total: int, depth: int, min_part: int = 1
) -> Iterator[tuple[int, ...]]:
    """Yield every partition of `total` into at most `depth` positive parts in ascending order."""
    yield (total,)
    if depth > 1:
        for first in range(min_part, total // 2 + 1):
            for rest in integer_partitions(total - first, depth - 1, first):
                yield (first, *rest)


def solve_repeats(combinations: np.ndarray, target_counts: np.ndarray) -> np.ndarray:
    """Return the repeat count per combination that minimises squared error to `target_counts`.

    Uses the Lawson-Hanson active-set method. Each combination is a row of indices into
    `target_counts`, with index 0 reserved for padding.
    """

    def build_design_matrix(selected: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(target_counts), len(selected)))
        np.add.at(
            matrix, (combinations[selected], np.arange(len(selected))[:, None]), 1
        )
        matrix[0] = 0
        return matrix

    def solve_unconstrained(selected: np.ndarray) -> np.ndarray:
        indices = combinations[selected]
        return np.linalg.solve(
            build_design_matrix(selected)[indices].sum(axis=1),
            target_counts[indices].sum(axis=1),
        )

    active, repeats = np.empty(0, int), np.empty(0)
    tolerance = max(1e-3, 1e-9 * target_counts.max())
    previous_error = np.inf
    while True:
        residual = target_counts - build_design_matrix(active) @ repeats
        gains = residual[combinations].sum(axis=1)
        if gains.max() <= tolerance or residual @ residual >= previous_error:
            return np.bincount(active, repeats, len(combinations))
        previous_error = residual @ residual
        active = np.append(active, gains.argmax())
        repeats = np.append(repeats, 0)
        while (solution := solve_unconstrained(active)).min(initial=1) < 0:
            negative_indices = np.flatnonzero(solution < 0)
            step_sizes = repeats[negative_indices] / (
                repeats[negative_indices] - solution[negative_indices]
            )
            repeats = np.maximum(repeats + step_sizes.min() * (solution - repeats), 0)
            blocking_index = negative_indices[step_sizes.argmin()]
            active = np.delete(active, blocking_index)
            repeats = np.delete(repeats, blocking_index)
        repeats = solution


def _allocate_combination(
    class_ranges: list[range], repeats: int, remaining: Counter, window: int
) -> Iterator[PackingPattern]:
    """Apply a combination of length classes up to `repeats` times, consuming `remaining` pieces."""
    while repeats:
        runs = Counter()
        for lengths in class_ranges:
            length = next(
                (length for length in lengths if remaining[length] > runs[length]), None
            )
            if length is None:
                return
            runs[length] += 1
        num_sequences = min(
            repeats, *(remaining[length] // count for length, count in runs.items())
        )
        remaining.subtract(
            {length: count * num_sequences for length, count in runs.items()}
        )
        repeats -= num_sequences
        yield PackingPattern(
            window - sum(runs.elements()), tuple(runs.items()), num_sequences
        )


def _best_fit_decreasing(
    patterns: list[PackingPattern], remaining: Counter, window: int
) -> list[PackingPattern]:
    """Pack the remaining pieces, longest first, into the patterns with the tightest fit."""
    patterns = sorted(patterns)
    for length, num_unpacked in sorted(remaining.items(), reverse=True):
        while num_unpacked:
            index = bisect_left(patterns, (length,))
            best_fit = (
                patterns.pop(index)
                if index < len(patterns)
                else PackingPattern(window, (), num_unpacked)
            )
            num_pieces = min(best_fit.room // length, num_unpacked)
            num_sequences = min(best_fit.sequences, num_unpacked // num_pieces)
            runs = (*best_fit.runs, (length, num_pieces))
            insort(
                patterns,
                PackingPattern(
                    best_fit.room - num_pieces * length, runs, num_sequences
                ),
            )
            if best_fit.runs and num_sequences < best_fit.sequences:
                insort(
                    patterns,
                    best_fit._replace(sequences=best_fit.sequences - num_sequences),
                )
            num_unpacked -= num_sequences * num_pieces
    return patterns


def plan_packing(
    histogram: Mapping[int, int], window: int, depth: int, length_classes: int
) -> list[PackingPattern]:
    """Return patterns that use every piece in `histogram` (length to count) exactly once.

    Lengths are rounded up to multiples of `window / length_classes`. Combinations of at most
    `depth` such lengths that fill a window are fitted to the histogram, and their repeat counts
    are rounded. Leftover pieces are packed greedily by their exact lengths, with no depth limit.
    """
    num_classes = min(length_classes, window)
    upper_bounds = [
        class_id * window // num_classes for class_id in range(num_classes + 1)
    ]
    class_ranges = [
        range(high, low, -1) for low, high in zip([0, *upper_bounds], upper_bounds)
    ]
    remaining = Counter(histogram)
    target_counts = np.array(
        [sum(remaining[length] for length in lengths) for lengths in class_ranges],
        float,
    )

    combinations = list(integer_partitions(num_classes, depth))
    padded = np.array([(0,) * (depth - len(parts)) + parts for parts in combinations])
    repeats = np.rint(solve_repeats(padded, target_counts)).astype(np.int64)
    patterns = []
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        slots = [class_ranges[class_id] for class_id in reversed(combinations[index])]
        patterns += _allocate_combination(slots, int(repeats[index]), remaining, window)
    return _best_fit_decreasing(patterns, remaining, window)
