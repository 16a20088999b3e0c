"""Bin packing by bin completion (Korf, 2002) on a histogram of item sizes.

Items of the same size are interchangeable, so a packing is a list of bin patterns, each with the
number of bins that use it. The cost depends on the capacity, and only logarithmically on the item count.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from hashlib import blake2b
from itertools import islice, repeat
from typing import NamedTuple

import numpy as np

# A pattern describes the contents of one bin as (item size, count) pairs.
BinPattern = tuple[tuple[int, int], ...]
Packing = list[tuple[BinPattern, int]]

# Branching first tries a pattern's maximum repeat count divided by this value. On backtracking, it
# divides the count again, down to a single bin, so the search remains complete.
_REPEAT_DIVISOR = 8


class Solution(NamedTuple):
    """A packing, its bin count, and a lower bound on the optimal bin count.

    ``bins`` equals ``lower_bound`` unless the search hit its step limit.
    """

    packing: Packing
    bins: int
    lower_bound: int


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> Packing:
    """Pack items in decreasing order of size, placing each in the fullest bin that can hold it."""
    bins_by_residual: dict[int, Packing] = defaultdict(list)
    for size, remaining in sorted(histogram.items(), reverse=True):
        residual = size
        while remaining:
            while residual < capacity and not bins_by_residual[residual]:
                residual += 1
            pattern, bins = (
                bins_by_residual[residual].pop()
                if residual < capacity
                else ((), remaining)
            )
            items_per_bin = min(residual // size, remaining)
            used_bins = min(bins, remaining // items_per_bin)
            if pattern and used_bins < bins:
                bins_by_residual[residual].append((pattern, bins - used_bins))
            bins_by_residual[residual - items_per_bin * size].append(
                ((*pattern, (size, items_per_bin)), used_bins)
            )
            remaining -= items_per_bin * used_bins
    return [group for groups in bins_by_residual.values() for group in groups]


def _waste_lower_bound(counts: np.ndarray) -> int:
    """Return a lower bound on waste: the space beside items over half the capacity that smaller items cannot fill."""
    capacity = len(counts) - 1
    residuals = np.arange((capacity + 1) // 2)
    return max(
        0,
        int(
            np.cumsum(
                residuals * (counts[capacity - residuals] - counts[residuals])
            ).max()
        ),
    )


def _extend_subset_sums(sums: int, size: int, count: int, limit: int) -> int:
    """Extend a bitset of subset sums with up to ``count`` items of ``size``, dropping sums above ``limit``."""
    count, batch = min(count, limit // size), 1
    while count:
        batch = min(batch, count)
        sums |= sums << (size * batch)
        count, batch = count - batch, 2 * batch
    return sums & ((2 << limit) - 1)


def _is_dominated(
    selected: BinPattern, available: Mapping[int, int], slack: int, residual: int
) -> bool:
    """Check whether an excluded item could replace a possibly empty subset of ``selected`` and still fit."""
    selected_counts = dict(selected)
    excluded_sizes = sum(
        1 << size
        for size, count in available.items()
        if count > selected_counts.get(size, 0)
    )
    subset_sums = 1
    singleton_sums = 0
    non_singleton_sums = 1
    for size, count in selected:
        new_sums = _extend_subset_sums(subset_sums << size, size, count - 1, residual)
        non_singleton_sums |= new_sums & ~(1 << size)
        subset_sums = subset_sums | new_sums
        singleton_sums = singleton_sums | 1 << size
    replacement_sizes = _extend_subset_sums(non_singleton_sums, 1, slack, residual)
    if slack:
        replacement_sizes |= _extend_subset_sums(
            singleton_sums << 1, 1, slack - 1, residual
        )
    return bool(replacement_sizes & excluded_sizes)


def _iter_completions(
    counts: np.ndarray, max_waste: int
) -> Iterator[tuple[BinPattern, int] | None]:
    """Yield ``(pattern, waste)`` for each undominated pattern containing the largest item, fullest first.

    Dominated patterns yield ``None`` so that the caller can count them against its step budget.
    """
    largest = int(np.flatnonzero(counts)[-1])
    residual = len(counts) - 1 - largest
    candidates = enumerate(counts[: residual + 1].tolist())
    available = {size: count - (size == largest) for size, count in candidates if count}
    if available.get(residual):
        # A single item that fills the bin exactly dominates every other completion.
        yield tuple(Counter([largest, residual]).items()), 0
        return

    sizes, reachable_sums = list(available), [1]
    for size in sizes:
        reachable_sums.append(
            _extend_subset_sums(reachable_sums[-1], size, available[size], residual)
        )

    def iter_subsets(target_sum: int, stop_index: int) -> Iterator[BinPattern]:
        if not target_sum:
            yield ()
        for index in reversed(range(stop_index)):
            if not target_sum or not reachable_sums[index + 1] >> target_sum & 1:
                break
            size = sizes[index]
            for count in range(min(available[size], target_sum // size), 0, -1):
                if reachable_sums[index] >> (target_sum - count * size) & 1:
                    for rest in iter_subsets(target_sum - count * size, index):
                        yield (size, count), *rest

    for waste in range(min(max_waste, residual) + 1):
        for selected in iter_subsets(residual - waste, len(sizes)):
            pattern = Counter({largest: 1}) + Counter(dict(selected))
            yield (
                None
                if _is_dominated(selected, available, waste, residual)
                else (tuple(pattern.items()), waste)
            )


def _subtract_pattern(counts: np.ndarray, pattern: BinPattern, bins: int) -> np.ndarray:
    remaining = counts.copy()
    for size, count in pattern:
        remaining[size] -= bins * count
    return remaining


def _iter_branches(
    counts: np.ndarray, max_waste: int
) -> Iterator[tuple[BinPattern, int, int] | None]:
    """Yield the patterns from :func:`_iter_completions`, each with a repeat count and the total waste."""
    for completion in _iter_completions(counts, max_waste):
        if completion is None:
            yield None
            continue
        pattern, waste = completion
        bins = min(int(counts[size]) // count for size, count in pattern)
        is_forced = not waste and sum(count for _, count in pattern) <= 2
        if is_forced:
            yield pattern, bins, 0
            continue
        while (bins := bins // _REPEAT_DIVISOR) > 1:
            yield pattern, bins, bins * waste
        yield pattern, 1, waste


def _search(counts: np.ndarray, max_waste: int, budget: Iterator) -> Packing | None:
    """Search depth-first for a packing that wastes at most ``max_waste``.

    Return ``None`` if no such packing exists or the step ``budget`` is exhausted.

    The search can be thousands of levels deep, so each stack frame stores how many branches it has
    tried instead of an iterator. Different branch orders often leave the same items, so infeasible
    states are memoized by digest.
    """

    def hash_state(counts: np.ndarray, max_waste: int) -> tuple[bytes, int]:
        return blake2b(counts, digest_size=16).digest(), max_waste

    stack: list[tuple[BinPattern, int, int, int]] = []
    n_tried, infeasible = 0, set()
    while counts.any():
        for n_tried, (_, branch) in islice(
            enumerate(zip(budget, _iter_branches(counts, max_waste)), 1), n_tried, None
        ):
            if branch is None:
                continue
            pattern, bins, waste = branch
            rest = _subtract_pattern(counts, pattern, bins)
            if (
                max_waste - waste >= _waste_lower_bound(rest)
                and hash_state(rest, max_waste - waste) not in infeasible
            ):
                stack.append((pattern, bins, waste, n_tried))
                counts, max_waste, n_tried = rest, max_waste - waste, 0
                break
        else:
            if not stack:
                return None
            infeasible.add(hash_state(counts, max_waste))
            pattern, bins, waste, n_tried = stack.pop()
            counts, max_waste = (
                _subtract_pattern(counts, pattern, -bins),
                max_waste + waste,
            )
    return [(pattern, bins) for pattern, bins, _, _ in stack]


def solve(
    histogram: Mapping[int, int], capacity: int, max_steps: int | None = 20_000
) -> Solution:
    """Pack ``histogram[size]`` items of each size from 1 to ``capacity``, minimizing the bin count.

    Best-fit decreasing provides the initial incumbent. Branch and bound then looks for a packing with
    fewer bins, pruning branches whose accumulated waste plus a lower bound on future waste rules that
    out. The packing is optimal if it meets the lower bound or all branches are exhausted. Because this
    can take exponential time, the search stops after ``max_steps`` steps (``None`` disables the limit).
    Every item is always packed, and the result is never worse than best-fit decreasing.
    """
    if any(not 1 <= size <= capacity for size in histogram):
        raise ValueError(f"Sizes must be from 1 to {capacity}")
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    total_size = sum(size * count for size, count in histogram.items())
    lower_bound = -(-(total_size + _waste_lower_bound(counts)) // capacity)

    budget = repeat(True) if max_steps is None else repeat(True, max_steps)
    candidate: Packing | None = best_fit_decreasing(histogram, capacity)
    while candidate is not None:
        incumbent = candidate
        bins = sum(repeats for _, repeats in candidate)
        candidate = (
            _search(counts, (bins - 1) * capacity - total_size, budget)
            if bins > lower_bound
            else None
        )
    if next(budget, False):
        lower_bound = bins

    pattern_counts: Counter = Counter()
    for pattern, repeats in incumbent:
        pattern_counts[tuple(sorted(pattern, reverse=True))] += repeats
    return Solution(sorted(pattern_counts.items(), reverse=True), bins, lower_bound)
