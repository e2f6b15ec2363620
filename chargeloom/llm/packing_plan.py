"""Plan which piece lengths share a sequence, using only the length histogram.

Follows the non-negative least squares packing of Krell et al., "Efficient Sequence Packing
without Cross-contamination" (2021). The cost depends on the window size, not the number of pieces.
"""

from collections import defaultdict
from typing import NamedTuple

import numpy as np

# Slots up to this length may be left as padding, so their residuals get a low weight.
_PADDING_LENGTH = 8
_PADDING_WEIGHT = 0.09

_PRICING_PASSES = 60
_DESCENT_STEPS = 200
_TOLERANCE = 1e-4


class PackingPattern(NamedTuple):
    """An ordered layout of piece ``lengths`` shared by ``repeats`` sequences."""

    lengths: tuple[int, ...]
    repeats: int


def plan_sequences(histogram: np.ndarray) -> list[PackingPattern]:
    """Return patterns that pack exactly ``histogram[n]`` pieces of each length n.

    The last index of ``histogram`` is the window size.
    """
    window = len(histogram) - 1
    remaining = histogram.astype(np.int64)
    patterns = [PackingPattern((window,), int(remaining[window]))]
    remaining[[0, window]] = 0

    combinations = enumerate_combinations(window)
    is_usable = (remaining > 0) | (np.arange(window + 1) <= _PADDING_LENGTH)
    combinations = combinations[is_usable[combinations].all(axis=1)]
    repeats = solve_repeats(combinations, remaining)
    for index in np.argsort(-repeats, kind="stable")[
        : np.count_nonzero(repeats >= 0.5)
    ]:
        lengths = [
            n
            for n in combinations[index].tolist()
            if n > _PADDING_LENGTH or remaining[n]
        ]
        max_repeats = min(
            (remaining[n] // lengths.count(n) for n in lengths), default=0
        )
        patterns.append(
            PackingPattern(tuple(lengths), int(min(repeats[index] + 0.5, max_repeats)))
        )
        for length in lengths:
            remaining[length] -= patterns[-1].repeats
    return [
        pattern
        for pattern in patterns + best_fit_decreasing(remaining)
        if pattern.repeats
    ]


def enumerate_combinations(window: int) -> np.ndarray:
    """List all ways to fill the window with two or three pieces, longest first (0 = no piece)."""
    middle, shortest = np.mgrid[1 : window // 2 + 1, : window // 3 + 1]
    triples = np.dstack((window - middle - shortest, middle, shortest)).reshape(-1, 3)
    return triples[(triples[:, 0] >= triples[:, 1]) & (triples[:, 1] >= triples[:, 2])]


def length_weights(window: int) -> np.ndarray:
    """Return the weight of the squared residual for each piece length."""
    weights = np.ones(window + 1)
    weights[: _PADDING_LENGTH + 1] = _PADDING_WEIGHT
    weights[0] = 0
    return weights


def solve_repeats(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Solve for the non-negative repeat counts of ``combinations`` that best fit ``histogram``.

    Only a working set is optimized at a time. Each pass drops the combinations that reached zero
    and, for each longest-piece length, adds the one that would reduce the error most. This keeps
    the solution sparse, so little is lost when rounding it to integers.
    """
    weights = length_weights(len(histogram) - 1)
    repeats = np.zeros(len(combinations))
    for _ in range(_PRICING_PASSES):
        gains = _negative_gradient(combinations, repeats, histogram, weights)
        if gains.max(initial=0) <= _TOLERANCE * np.median(histogram):
            break
        by_gain = np.argsort(-gains, kind="stable")[: np.count_nonzero(gains > 0)]
        new_indices = by_gain[np.unique(combinations[by_gain, 0], return_index=True)[1]]
        working_set = np.union1d(np.flatnonzero(repeats), new_indices)
        repeats[working_set] = _projected_gradient_descent(
            combinations[working_set], repeats[working_set], histogram, weights
        )
    return repeats


def best_fit_decreasing(histogram: np.ndarray) -> list[PackingPattern]:
    """Pack pieces, longest first, into the fullest sequence they fit, batching equal lengths."""
    window = len(histogram) - 1
    by_capacity: dict[int, list[PackingPattern]] = defaultdict(list)
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            capacity = next(
                (
                    capacity
                    for capacity in range(length, window)
                    if by_capacity.get(capacity)
                ),
                window,
            )
            lengths, repeats = (
                by_capacity[capacity].pop() if capacity < window else ((), remaining)
            )
            per_sequence = min(capacity // length, remaining)
            num_filled = min(repeats, remaining // per_sequence)
            by_capacity[capacity - per_sequence * length].append(
                PackingPattern(lengths + (length,) * per_sequence, num_filled)
            )
            if lengths and num_filled < repeats:
                by_capacity[capacity].append(
                    PackingPattern(lengths, repeats - num_filled)
                )
            remaining -= per_sequence * num_filled
    return [
        pattern for capacity in sorted(by_capacity) for pattern in by_capacity[capacity]
    ]


def _negative_gradient(
    combinations: np.ndarray,
    repeats: np.ndarray,
    histogram: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Return the negative gradient of the weighted squared error with respect to ``repeats``."""
    packed_counts = np.bincount(
        combinations.ravel(), np.repeat(repeats, 3), len(histogram)
    )
    return (weights * (histogram - packed_counts))[combinations] @ np.ones(3)


def _projected_gradient_descent(
    combinations: np.ndarray,
    repeats: np.ndarray,
    histogram: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Run accelerated projected gradient descent with a safe step size per combination."""
    usage_counts = np.bincount(combinations.ravel(), minlength=len(histogram))
    step_sizes = 1 / (weights * usage_counts)[combinations].sum(axis=1)
    lookahead = repeats
    for iteration in range(_DESCENT_STEPS):
        updated = np.maximum(
            lookahead
            + step_sizes
            * _negative_gradient(combinations, lookahead, histogram, weights),
            0,
        )
        repeats, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - repeats
        )
    return repeats
