"""Cutting-stock solver for a length histogram, using column generation (Gilmore and Gomory, 1961).

A *pattern* gives the number of pieces of each length in one sequence. A linear program (LP) chooses
how often to use each pattern. A knapsack pricing subproblem then uses the LP's dual values to find
patterns with negative reduced cost. Runtime depends on the capacity, not on the corpus size.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np

_EPSILON = 1e-7
# Maximum pivots per pricing round, and the number of rounds over which progress is measured.
_PIVOTS_PER_PRICING = 64
_MAX_STALLED_ROUNDS = 16


def plan_patterns(
    histogram: Mapping[int, int], capacity: int, gap: float = 1e-4
) -> dict[tuple[int, ...], int]:
    """Return the sequence count for each pattern, keyed by its lengths in descending order.

    The plan covers the histogram exactly. The LP solution is rounded down, then up where enough
    pieces remain, and the few leftover pieces are packed greedily.
    """
    if not histogram:
        return {}
    lengths = np.array(sorted(histogram))
    if lengths[0] < 1 or lengths[-1] > capacity:
        raise ValueError(f"Lengths must lie between 1 and {capacity}")
    remaining = np.array([histogram[length] for length in lengths])
    patterns, usages = solve_relaxation(lengths, remaining, capacity, gap)

    plan: Counter[tuple[int, ...]] = Counter()

    def add_to_plan(pattern: np.ndarray, max_count: int) -> None:
        nonzero = np.flatnonzero(pattern)
        if count := min(max_count, int((remaining[nonzero] // pattern[nonzero]).min())):
            remaining[nonzero] -= count * pattern[nonzero]
            plan[tuple(np.repeat(lengths, pattern)[::-1].tolist())] += count

    for pattern, usage in zip(patterns, usages):
        add_to_plan(pattern, int(usage))
    for index in np.argsort(-(usages % 1), kind="stable"):
        add_to_plan(patterns[index], round(usages[index] % 1))
    while remaining.any():
        add_to_plan(_fill_greedily(lengths, remaining, capacity), int(remaining.max()))
    return dict(plan)


def solve_relaxation(
    lengths: np.ndarray, counts: np.ndarray, capacity: int, gap: float
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation with the revised simplex method.

    Returns the patterns, one per row, and their fractional usage counts. Stops once the optimality
    gap or the total improvement over recent pricing rounds is at most a fraction ``gap`` of the
    sequences, or a single sequence. A ``gap`` of 0 solves to optimality.
    """
    # Perturb the demand to prevent the simplex method from cycling on degenerate solutions.
    demand = counts + np.random.default_rng(0).uniform(1e-5, 1e-4, len(counts))
    patterns, usages, exhausted = map(
        np.array, zip(*_build_initial_basis(lengths, demand, capacity))
    )
    basis_inverse = _invert_triangular(patterns, exhausted)
    lower_bound = (demand * lengths).sum() / capacity
    objectives = [np.inf] * _MAX_STALLED_ROUNDS
    while True:
        duals = basis_inverse.sum(axis=0)
        candidates = _generate_candidate_patterns(lengths, duals, capacity)
        gains = _matvec(candidates, duals) - 1
        objectives.append(usages.sum())
        lower_bound = max(lower_bound, objectives[-1] / (1 + max(gains.max(), 0)))
        improvement = min(
            objectives[-1] - lower_bound,
            objectives[-1 - _MAX_STALLED_ROUNDS] - objectives[-1],
        )
        if gains.max() < _EPSILON or (gap and improvement <= max(1, gap * lower_bound)):
            return patterns, usages
        _pivot_candidates(patterns, usages, basis_inverse, candidates, gains)


def _pivot_candidates(
    patterns: np.ndarray,
    usages: np.ndarray,
    basis_inverse: np.ndarray,
    candidates: np.ndarray,
    gains: np.ndarray,
) -> None:
    """Pivot the candidates with the highest gain (negated reduced cost) into the basis, in place.

    Each pivot is a rank-one update of the basis inverse. The updates are accumulated and applied
    together at the end.
    """
    candidate_indices, length_indices = np.nonzero(candidates)
    coefficients = candidates[candidate_indices, length_indices]
    directions, rows = np.zeros((2, _PIVOTS_PER_PRICING, len(usages)))
    for pivot in range(_PIVOTS_PER_PRICING):
        entering = gains.argmax()
        if gains[entering] < _EPSILON:
            break
        nonzero = np.flatnonzero(candidates[entering])
        piece_counts = candidates[entering, nonzero]
        correction = _matvec(directions.T, _matvec(rows[:, nonzero], piece_counts))
        direction = _matvec(basis_inverse[:, nonzero], piece_counts) - correction
        eligible = np.flatnonzero(direction > _EPSILON)
        leaving = eligible[np.argmin(usages[eligible] / direction[eligible])]
        step = usages[leaving] / direction[leaving]
        row = (
            basis_inverse[leaving] - _matvec(rows.T, directions[:, leaving])
        ) / direction[leaving]
        np.maximum(usages - step * direction, 0, out=usages)
        patterns[leaving], usages[leaving] = candidates[entering], step
        direction[leaving] -= 1
        directions[pivot], rows[pivot] = direction, row
        gains -= gains[entering] * np.bincount(
            candidate_indices, coefficients * row[length_indices]
        )
    basis_inverse -= np.einsum("ki,kj->ij", directions, rows)


def _generate_candidate_patterns(
    lengths: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find the highest-value pattern containing each length."""
    best_values = np.zeros(capacity + 1)
    best_patterns = np.zeros((capacity + 1, len(lengths)), np.int32)
    for size, num_fitting in enumerate(
        np.searchsorted(lengths, range(capacity + 1), "right")
    ):
        if num_fitting:
            values = duals[:num_fitting] + best_values[size - lengths[:num_fitting]]
            best = values.argmax()
            if values[best] > 0:
                best_values[size], best_patterns[size] = (
                    values[best],
                    best_patterns[size - lengths[best]],
                )
                best_patterns[size, best] += 1
    return best_patterns[capacity - lengths] + np.eye(len(lengths), dtype=np.int32)


def _build_initial_basis(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, float, int]]:
    """Yield one greedy pattern per length, each used until it exhausts the demand for a length."""
    remaining = demand.copy()
    is_active = np.ones(len(demand), bool)
    while is_active.any():
        pattern = _fill_greedily(
            lengths, np.maximum(remaining, 1) * is_active, capacity
        )
        nonzero = np.flatnonzero(pattern)
        exhausted = nonzero[np.argmin(remaining[nonzero] / pattern[nonzero])]
        usage = remaining[exhausted] / pattern[exhausted]
        remaining = np.maximum(remaining - usage * pattern, 0)
        is_active[exhausted] = False
        yield pattern, usage, exhausted


def _invert_triangular(patterns: np.ndarray, exhausted: np.ndarray) -> np.ndarray:
    """Invert the basis by back substitution, as no pattern uses a previously exhausted length."""
    inverse = np.zeros(patterns.shape)
    for pattern_index, length_index in reversed(list(enumerate(exhausted))):
        nonzero = np.flatnonzero(patterns[pattern_index])
        column = -_matvec(inverse[:, nonzero], patterns[pattern_index, nonzero])
        column[pattern_index] += 1
        inverse[:, length_index] = column / patterns[pattern_index, length_index]
    return inverse


def _matvec(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Compute ``matrix @ vector`` without BLAS, whose threads can deadlock after forking a JVM."""
    return np.einsum("ij,j->i", matrix, vector)


def _fill_greedily(
    lengths: np.ndarray, counts: np.ndarray, free_space: int
) -> np.ndarray:
    """Build a pattern longest piece first, until one or two high-count lengths fill it exactly."""
    remaining = np.zeros(free_space + 1)
    pattern = np.zeros(free_space + 1, np.int64)
    remaining[lengths], remaining[0] = counts, np.inf
    while longest := np.flatnonzero(remaining[: free_space + 1] >= 1)[-1]:
        pair_counts = np.minimum(remaining[: free_space + 1], remaining[free_space::-1])
        pair_counts[free_space // 2] /= 2 - free_space % 2
        first = pair_counts.argmax()
        for length in (
            (first, free_space - first)
            if pattern.any() and pair_counts[first] >= 1
            else (longest,)
        ):
            pattern[length] += 1
            remaining[length] -= 1
            free_space -= length
    return pattern[lengths]
