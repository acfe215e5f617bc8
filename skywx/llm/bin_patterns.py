"""Bin packing over a histogram of item sizes, using Martello-Toth reduction followed by best-fit decreasing.

Items of the same size are interchangeable, so both steps process identical bins in bulk. Time and memory
scale with the bin capacity, not the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from itertools import islice
from typing import NamedTuple


class BinPattern(NamedTuple):
    """A packing pattern shared by ``bins`` identical bins, with ``contents`` as (size, item count) pairs."""

    contents: tuple[tuple[int, int], ...]
    bins: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Return bin patterns that pack every item in the histogram exactly once."""
    fixed_patterns, remaining_histogram = fix_dominant_bins(histogram, capacity)
    return fixed_patterns + best_fit_decreasing(remaining_histogram, capacity)


def fix_dominant_bins(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Return bins of up to three items that belong to some optimal packing, and a histogram of the remaining items.

    Bin A dominates bin B if B's items can be partitioned into groups, each no larger than a corresponding item in A.
    Any packing can then be rearranged by swaps to include the dominant bin. Removing items only eliminates
    alternatives, so a dominant bin can be repeated until its items are exhausted.
    """
    pool = _ItemPool(histogram)
    fixed_patterns = []
    previous_count = None
    while len(fixed_patterns) != previous_count:
        previous_count = len(fixed_patterns)
        for size in pool.sizes[::-1]:
            while pool.counts[size] and (
                items := _find_dominant_bin(pool, size, capacity)
            ):
                fixed_patterns.append(pool.take_all(items))
    return fixed_patterns, {size: pool.counts[size] for size in pool.sizes}


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Assign each item, largest first, to the fullest bin it fits in. Each size adds at most two patterns."""
    by_free_space = [(capacity, BinPattern((), sum(histogram.values())))]
    for size, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space, (contents, num_bins) = by_free_space.pop(
                bisect_left(by_free_space, (size,))
            )
            per_bin = min(free_space // size, remaining)
            num_filled = min(num_bins, remaining // per_bin)
            insort(
                by_free_space,
                (
                    free_space - per_bin * size,
                    BinPattern((*contents, (size, per_bin)), num_filled),
                ),
            )
            if num_filled < num_bins:
                insort(
                    by_free_space,
                    (free_space, BinPattern(contents, num_bins - num_filled)),
                )
            remaining -= num_filled * per_bin
    return [pattern for _, pattern in by_free_space if pattern.contents]


class _ItemPool:
    """A multiset of the items not yet assigned to a bin."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = +Counter(histogram)
        self.sizes = sorted(self.counts)

    def largest(self, max_size: int, *excluded: int) -> int:
        """Return the largest size up to ``max_size``, ignoring one item per ``excluded`` entry, or 0 if none fits."""
        indices = range(bisect_right(self.sizes, max_size) - 1, -1, -1)
        return next(
            (
                size
                for index in indices
                if self.counts[size := self.sizes[index]] > excluded.count(size)
            ),
            0,
        )

    def smallest(self, n: int, excluded_size: int) -> list[int]:
        """Return up to ``n`` of the smallest items, ignoring one item of ``excluded_size``."""
        items = (
            size
            for size in self.sizes
            for _ in range(self.counts[size] - (size == excluded_size))
        )
        return list(islice(items, n))

    def take_all(self, items: list[int]) -> BinPattern:
        """Fill as many bins as possible with this combination of items, removing them from the pool."""
        required_counts = Counter(items)
        num_bins = min(
            self.counts[size] // per_bin for size, per_bin in required_counts.items()
        )
        for size, per_bin in required_counts.items():
            self.counts[size] -= num_bins * per_bin
            if not self.counts[size]:
                self.sizes.remove(size)
        return BinPattern(tuple(required_counts.items()), num_bins)


def _find_dominant_bin(pool: _ItemPool, size: int, capacity: int) -> list[int] | None:
    """Return the items of a bin that provably dominates all other bins containing an item of ``size``, or None."""
    free_space = capacity - size
    second = pool.largest(free_space, size)
    third = pool.largest(free_space - second, size, second)
    items = [item for item in (size, second, third) if item]
    if second in (0, free_space):
        return items
    smallest = pool.smallest(3, size)
    if len(smallest) == 3 and sum(smallest) <= free_space:
        return None
    # Only a pair can still disprove dominance: its smaller item must exceed ``third`` and its sum ``second``.
    for smaller in pool.sizes[
        bisect_right(pool.sizes, third) : bisect_right(pool.sizes, free_space // 2)
    ]:
        larger = pool.largest(free_space - smaller, size, smaller)
        if (
            pool.counts[smaller] > (smaller == size)
            and larger >= smaller
            and larger + smaller > second
        ):
            return None
    return items
