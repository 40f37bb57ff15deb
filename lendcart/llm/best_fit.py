"""Best-fit decreasing bin packing over a histogram of item sizes.

Items of equal size are interchangeable, as are bins with equal free space. A run of equal items is
therefore assigned to a range of equal bins in one step, and the plan's size depends only on the
capacity: each size adds at most four bin ranges, and a bin holds fewer than ``sqrt(2 * capacity)``
distinct sizes.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """An assignment of ``count`` items of one size, numbered from ``first_item``, to consecutive
    bins from ``first_bin``. Each bin takes up to ``per_bin`` items, starting at ``offset``.
    """

    size: int
    first_item: int
    count: int
    first_bin: int
    per_bin: int
    offset: int


class OpenBins:
    """Ranges of open bins, indexed by free space in a segment tree.

    Each node stores the maximum free space in its subtree, so the best-fitting bin is found in a
    single descent from the root.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._runs: list[list[range]] = [[] for _ in range(capacity + 1)]

    def add(self, free_space: int, bins: range) -> None:
        """Register a range of bins that each have ``free_space`` remaining."""
        if free_space and bins:
            self._runs[free_space].append(bins)
            self._refresh(free_space)

    def take_tightest(self, size: int) -> tuple[int, range] | None:
        """Pop the best-fitting ``(free_space, bins)`` for ``size``, or return None if none fits."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        free_space = node - self._leaves
        bins = self._runs[free_space].pop()
        self._refresh(free_space)
        return free_space, bins

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Pack ``counts[size]`` items of each size, largest first, into the best-fitting bins."""
    if not all(0 < size <= capacity for size in counts):
        raise ValueError(f"Sizes must be between 1 and {capacity}.")
    open_bins, n_bins = OpenBins(capacity), 0
    for size in sorted(counts, reverse=True):
        n_placed = 0
        while n_pending := counts[size] - n_placed:
            if best_fit := open_bins.take_tightest(size):
                free_space, bins = best_fit
            else:
                free_space = capacity
                bins = range(n_bins, n_bins - (-n_pending // (capacity // size)))
                n_bins = bins.stop
            # A bin remains the best fit for items of this size until it cannot hold another.
            per_bin = free_space // size
            count = min(n_pending, per_bin * len(bins))
            yield Placement(
                size, n_placed, count, bins.start, per_bin, capacity - free_space
            )
            n_placed += count
            n_filled, remainder = divmod(count, per_bin)
            n_used = n_filled + (remainder > 0)
            open_bins.add(free_space - per_bin * size, bins[:n_filled])
            open_bins.add(free_space - remainder * size, bins[n_filled:n_used])
            open_bins.add(free_space, bins[n_used:])
