"""Histogram-based sequence packing: plan which piece lengths share a sequence (after Krell et al., 2021).

The cost depends on the context length, not the corpus size: the histogram has one count per length.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A sequence layout, given as runs of (piece length, piece count), that is used `repeats` times."""

    runs: list[tuple[int, int]]
    repeats: int


def plan_sequences(
    histogram: Mapping[int, int],
    context_length: int,
    max_buckets: int = 256,
    max_depth: int = 3,
) -> list[PackingPattern]:
    """Return patterns of at most `context_length` tokens that together use each piece in the histogram exactly once.

    Lengths are rounded up into at most `max_buckets` buckets. Every combination of up to `max_depth` buckets
    that fills the context gets a repeat count by non-negative least squares against the histogram.
    Pieces left over after rounding the counts fill the gaps, and then new sequences, longest first.
    """
    bucket_width = -(-context_length // max_buckets)
    num_buckets = context_length // bucket_width
    demand = np.zeros(num_buckets + 1)
    for length, count in histogram.items():
        demand[min(-(-length // bucket_width), num_buckets)] += count
    combinations = np.array(
        [
            (*parts, *[0] * (max_depth - len(parts)))
            for parts in _integer_partitions(num_buckets, max_depth, num_buckets)
        ]
    )
    repeats = np.rint(solve_repeats(combinations, demand)).astype(np.int64)

    remaining = _RemainingPieces(histogram)
    patterns = []
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        buckets = [int(bucket) for bucket in combinations[index] if bucket]
        length_ranges = [
            (
                (bucket - 1) * bucket_width,
                context_length if bucket == num_buckets else bucket * bucket_width,
            )
            for bucket in buckets
        ]
        patterns += remaining.draw_classes(length_ranges, int(repeats[index]))
    empty_pattern = PackingPattern([], sum(histogram.values()))
    return [
        filled
        for pattern in (*patterns, empty_pattern)
        for filled in remaining.top_up(pattern, context_length)
        if filled.runs
    ]


def solve_repeats(combinations: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Solve for the non-negative repeat counts whose bucket usage best matches `demand` (Lawson-Hanson NNLS).

    Each row of `combinations` lists bucket indices, padded with 0. The active-set method selects
    no more combinations than there are buckets, so the rounding error stays small.
    """
    target = np.r_[0.0, demand[1:]]
    tolerance = 1e-9 * max(target.max(), 1)
    active = np.zeros(0, int)
    counts = np.zeros(0)
    usage_matrix = np.zeros((0, len(target)))
    error = np.inf
    while (residual := target - counts @ usage_matrix) @ residual < error:
        error = residual @ residual
        gains = residual[combinations].sum(axis=1)
        best = gains.argmax()
        if gains[best] <= tolerance:
            break
        usage_row = np.bincount(combinations[best], combinations[best] > 0, len(target))
        active = np.r_[active, best]
        counts = np.r_[counts, 0.0]
        usage_matrix = np.vstack([usage_matrix, usage_row])
        while (
            (
                unconstrained := np.linalg.solve(
                    usage_matrix @ usage_matrix.T, usage_matrix @ target
                )
            )
            < 0
        ).any():
            # Step towards the unconstrained optimum until a count reaches 0, then drop that combination.
            step_sizes = np.divide(
                counts,
                counts - unconstrained,
                out=np.full(len(unconstrained), np.inf),
                where=unconstrained < 0,
            )
            keep_mask = np.arange(len(unconstrained)) != step_sizes.argmin()
            counts = np.maximum(counts + step_sizes.min() * (unconstrained - counts), 0)
            active = active[keep_mask]
            counts = counts[keep_mask]
            usage_matrix = usage_matrix[keep_mask]
        counts = unconstrained
    return np.bincount(active, counts, len(combinations))


def _integer_partitions(
    total: int, max_parts: int, max_value: int
) -> Iterator[tuple[int, ...]]:
    """Yield the partitions of `total` into up to `max_parts` non-increasing parts, none above `max_value`."""
    if total == 0:
        yield ()
    elif max_parts:
        for first in range(min(total, max_value), -(-total // max_parts) - 1, -1):
            yield from (
                (first, *rest)
                for rest in _integer_partitions(total - first, max_parts - 1, first)
            )


class _RemainingPieces:
    """Counts, by length, of the pieces not yet assigned to a pattern."""

    def __init__(self, histogram: Mapping[int, int]):
        self._left = {length: count for length, count in histogram.items() if count}
        self._lengths = sorted(self._left)

    def draw_classes(
        self, length_ranges: Sequence[tuple[int, int]], repeats: int
    ) -> Iterator[PackingPattern]:
        """Allocate up to `repeats` sequences with one piece from each (lower, upper] range, until a range runs out."""
        while repeats:
            runs: dict[int, int] = {}
            for lower, upper in length_ranges:
                length = next(
                    (n for n in self._fitting(upper) if self._left[n] > runs.get(n, 0)),
                    0,
                )
                if length <= lower:
                    return
                runs[length] = runs.get(length, 0) + 1
            num_allocated = self._take(runs.items(), repeats)
            yield PackingPattern(list(runs.items()), num_allocated)
            repeats -= num_allocated

    def top_up(
        self, pattern: PackingPattern, context_length: int
    ) -> Iterator[PackingPattern]:
        """Yield the pattern's sequences with their remaining capacity filled greedily, longest piece first."""
        repeats = pattern.repeats
        while repeats:
            capacity = context_length - sum(
                length * count for length, count in pattern.runs
            )
            added_runs = []
            max_length = capacity
            while length := next(self._fitting(max_length), 0):
                added_runs.append((length, min(capacity // length, self._left[length])))
                capacity -= length * added_runs[-1][1]
                max_length = min(capacity, length - 1)
            num_allocated = self._take(added_runs, repeats)
            yield PackingPattern(pattern.runs + added_runs, num_allocated)
            repeats -= num_allocated

    def _fitting(self, max_length: int) -> Iterator[int]:
        return (
            self._lengths[index]
            for index in reversed(range(bisect_right(self._lengths, max_length)))
        )

    def _take(self, runs: Iterable[tuple[int, int]], max_repeats: int) -> int:
        num_allocated = min(
            [max_repeats, *(self._left[length] // count for length, count in runs)]
        )
        for length, count in runs:
            self._left[length] -= count * num_allocated
            if not self._left[length]:
                self._lengths.remove(length)
        return num_allocated
