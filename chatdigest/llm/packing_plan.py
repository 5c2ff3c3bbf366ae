"""Sequence packing plans: which combinations of chunk sizes fill each window, and how often each is used.

Implements non-negative least-squares histogram packing (Krell et al., 2021). Its cost depends on the number
of distinct sizes rather than the number of chunks.
"""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

# Maps each chunk size to the number of chunks of that size in one window.
Pattern = Mapping[int, int]
Plan = list[tuple[Pattern, int]]


@dataclass(frozen=True)
class Planner:
    """Builds a packing plan for windows of ``window`` tokens from a histogram of exact chunk lengths.

    Each length is rounded up to a bucket *size*, by less than ``window / resolution`` and less than 1/32 of the
    length. The solver uses patterns of up to ``max_depth`` chunks, and the remaining chunks are packed greedily.
    """

    window: int
    resolution: int = 256
    max_depth: int = 12

    def size(self, length: int) -> int:
        """Round a chunk length up to its bucket size. The result is non-decreasing in ``length``."""
        step = max(
            min(2 ** (length.bit_length() - 1) // 32, self.window // self.resolution), 1
        )
        return min(-(-length // step) * step, self.window)

    def plan(self, length_counts: Mapping[int, int]) -> Plan:
        """Return size patterns and repeat counts that pack every chunk without splitting it."""
        size_counts = Counter()
        for length, count in length_counts.items():
            size_counts[self.size(length)] += count
        return plan_windows(size_counts, self.window, self.max_depth)

    def cuts(
        self, length_counts: Mapping[int, int], plan: Plan, max_padding: float
    ) -> dict[int, list[int]]:
        """Return the lengths to split, mapped to their part lengths, to bring ``plan`` within ``max_padding``.

        ``max_padding`` is a fraction of the planned capacity, and may be exceeded by less than one window. A
        chunk is split at the largest of 1/2, 1/4, etc. of the window that fits in it, because parts of those
        sizes combine to fill windows.
        """
        parts_by_length = {length: [length] for length in length_counts}
        while sizes_to_split := self._awkward_sizes(plan, parts_by_length, max_padding):
            histogram = Counter()
            for length, parts in parts_by_length.items():
                if self.size(parts[-1]) in sizes_to_split:
                    parts[-1:] = self._split(parts[-1])
                for part in parts:
                    histogram[part] += length_counts[length]
            plan = self.plan(histogram)
        return {
            length: parts for length, parts in parts_by_length.items() if len(parts) > 1
        }

    def _split(self, length: int) -> list[int]:
        head = self.window
        while head > length:
            head //= 2
        return [head, length - head] if head < length else [length]

    def _awkward_sizes(
        self, plan: Plan, parts_by_length: Mapping[int, list[int]], max_padding: float
    ) -> set[int]:
        """Return the largest splittable size in each of the most padded patterns, if padding exceeds the limit."""
        splittable = {
            self.size(parts[-1])
            for parts in parts_by_length.values()
            if len(self._split(parts[-1])) > 1
        }
        paddings = [
            repeats * (self.window - sum(size * n for size, n in pattern.items()))
            for pattern, repeats in plan
        ]
        budget = max_padding * self.window * sum(repeats for _, repeats in plan)
        remaining_padding = sum(paddings)
        if remaining_padding < budget + self.window:
            return set()
        sizes_to_split = set()
        # Target half the budget to leave room for the new parts' padding and avoid replanning.
        for padding, (pattern, _) in sorted(
            zip(paddings, plan), key=lambda entry: -entry[0]
        ):
            if remaining_padding > budget / 2 and (
                sizes := splittable.intersection(pattern)
            ):
                sizes_to_split.add(max(sizes))
                remaining_padding -= padding
        return sizes_to_split


def plan_windows(histogram: Mapping[int, int], capacity: int, max_depth: int) -> Plan:
    """Return patterns and repeat counts that together use every chunk in the histogram exactly once."""
    patterns = exact_fill_patterns(set(histogram), capacity, max_depth)
    # Weight rows by size so the residual measures capacity rather than chunk count.
    row_by_size = {size: row for row, size in enumerate(sorted(histogram))}
    matrix = np.zeros((len(row_by_size), len(patterns)))
    for column, pattern in enumerate(patterns):
        for size, count in pattern.items():
            matrix[row_by_size[size], column] = size * count / capacity
    solution = non_negative_least_squares(
        matrix, np.array([size * histogram[size] / capacity for size in row_by_size])
    )

    plan, remaining = [], Counter(histogram)

    def add_pattern(pattern: Pattern, max_repeats: float) -> None:
        if repeats := int(
            min(
                max_repeats,
                *(remaining[size] // count for size, count in pattern.items()),
            )
        ):
            plan.append((pattern, repeats))
            remaining.subtract(
                {size: count * repeats for size, count in pattern.items()}
            )

    for column in sorted(
        np.flatnonzero(solution), key=lambda column: -solution[column]
    ):
        add_pattern(patterns[column], np.floor(solution[column] + 1e-6))
    while remaining.total():
        add_pattern(_fill_largest_first(remaining, capacity), np.inf)
    return plan


def exact_fill_patterns(
    sizes: set[int], capacity: int, max_depth: int
) -> list[Pattern]:
    """List patterns that fill a window exactly: up to three chunks of any size, or up to ``max_depth`` of two sizes."""
    candidates = {(capacity,)} if capacity in sizes else set()
    for first in sizes:
        candidates.update(
            (first, second, capacity - first - second)
            for second in sizes
            if first <= second
        )
        for n_first in range(1, min(max_depth, capacity // first + 1)):
            remaining = capacity - first * n_first
            divisors = (
                n_second
                for n_second in range(1, max_depth - n_first + 1)
                if remaining % n_second == 0
            )
            candidates.update(
                (first,) * n_first + (remaining // n_second,) * n_second
                for n_second in divisors
            )
    feasible = {
        tuple(sorted(pattern))
        for pattern in candidates
        if len(pattern) <= max_depth and sizes.issuperset(pattern)
    }
    return [Counter(pattern) for pattern in sorted(feasible)]


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Find the x >= 0 that minimizes ``||matrix @ x - target||``, using the Lawson-Hanson active-set method.

    The solution has no more positive entries than the matrix has rows, so rounding it introduces little error.
    """
    rows, columns = np.nonzero(matrix)
    values = matrix[rows, columns]
    solution = np.zeros(matrix.shape[1])
    norms = np.sqrt(np.bincount(columns, values**2, len(solution)))
    passive_set = np.zeros(0, int)
    basis = matrix[:, :0]
    gram = np.zeros((0, 0))
    tolerance = 1e-7 * np.linalg.norm(target)
    squared_error = np.inf
    while len(values):
        residual = target - basis @ solution[passive_set]
        gradient = np.bincount(
            columns, values * residual[rows], len(solution)
        ) / np.maximum(norms, 1e-300)
        gradient[passive_set] = 0
        # Each iteration reduces the squared error until floating-point error dominates.
        if gradient.max() <= tolerance or residual @ residual >= squared_error:
            break
        squared_error = residual @ residual
        passive_set = np.append(passive_set, gradient.argmax())
        basis = np.column_stack([basis, matrix[:, passive_set[-1]]])
        gram = np.pad(gram, (0, 1))
        gram[-1] = gram[:, -1] = basis.T @ basis[:, -1]
        while ((unconstrained := np.linalg.solve(gram, basis.T @ target)) < 0).any():
            current = solution[passive_set]
            steps = np.where(
                unconstrained < 0,
                current / np.maximum(current - unconstrained, 1e-300),
                np.inf,
            )
            keep_mask = steps > steps.min()
            solution[passive_set] = (
                np.maximum(current + steps.min() * (unconstrained - current), 0)
                * keep_mask
            )
            passive_set = passive_set[keep_mask]
            basis = basis[:, keep_mask]
            gram = gram[np.ix_(keep_mask, keep_mask)]
        solution[passive_set] = unconstrained
    return solution


def _fill_largest_first(size_counts: Mapping[int, int], capacity: int) -> Pattern:
    pattern = {}
    for size in sorted(size_counts, reverse=True):
        if count := min(size_counts[size], capacity // size):
            pattern[size] = count
            capacity -= size * count
    return pattern
