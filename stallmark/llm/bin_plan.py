"""Build a bin-packing plan from a histogram of item lengths.

Items longer than a third of the capacity are paired, since no bin can hold three of them. Smaller items are then
packed using best-fit decreasing. Bins with identical contents are handled as a single range, so the plan's size
depends only on the capacity, not on the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class BinRange(NamedTuple):
    """A range of `count` consecutive bins starting at `first`, each with remaining capacity `gap`."""

    gap: int
    first: int
    count: int


class Placement(NamedTuple):
    """An assignment of items [`first_item`, `end_item`) of one length to consecutive bins, `per_bin` items each."""

    length: int
    first_item: int
    end_item: int
    per_bin: int
    first_bin: int
    first_offset: int


class _Planner:
    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.capacity = capacity
        self.counts = counts
        self.left = Counter(counts)
        self.opened = 0
        self.gaps: list[BinRange] = []
        self.placements: list[Placement] = []

    def _open(self, count: int) -> BinRange:
        self.opened += count
        return BinRange(self.capacity, self.opened - count, count)

    def _put(self, bins: BinRange, length: int, per_bin: int = 1) -> BinRange:
        first_item = self.counts[length] - self.left[length]
        num_items = per_bin * bins.count
        self.placements.append(
            Placement(
                length,
                first_item,
                first_item + num_items,
                per_bin,
                bins.first,
                self.capacity - bins.gap,
            )
        )
        self.left[length] -= num_items
        return bins._replace(gap=bins.gap - per_bin * length)

    def _offer(self, bins: BinRange) -> None:
        if bins.gap and bins.count:
            insort(self.gaps, bins)

    def match_large(self) -> None:
        """Place large items in new bins, longest first, pairing each with the longest large item that still fits."""
        lengths = sorted(length for length in self.left if 3 * length > self.capacity)
        while lengths:
            longest = lengths[-1]
            num_candidates = len(lengths) - (self.left[longest] == 1)
            num_fitting = bisect_right(
                lengths, self.capacity - longest, hi=num_candidates
            )
            bin_contents = Counter(
                [longest, lengths[num_fitting - 1]] if num_fitting else [longest]
            )
            bins = self._open(
                min(
                    self.left[length] // per_bin
                    for length, per_bin in bin_contents.items()
                )
            )
            for length, per_bin in bin_contents.items():
                bins = self._put(bins, length, per_bin)
                if not self.left[length]:
                    del lengths[bisect_left(lengths, length)]
            self._offer(bins)

    def fit_small(self, length: int) -> None:
        """Pack the remaining items of `length` by best fit. A chosen bin stays the best fit, so it takes all it can."""
        while remaining := self.left[length]:
            best_fit_index = bisect_left(self.gaps, (length,))
            if best_fit_index < len(self.gaps):
                bins = self.gaps.pop(best_fit_index)
            else:
                bins = self._open(max(1, remaining // (self.capacity // length)))
            per_bin = min(remaining, bins.gap // length)
            bins_used = min(bins.count, remaining // per_bin)
            self._offer(
                BinRange(bins.gap, bins.first + bins_used, bins.count - bins_used)
            )
            self._offer(self._put(bins._replace(count=bins_used), length, per_bin))


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign `counts[length]` items of each length to bins. Bins, and items within each length, are numbered from 0."""
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError(f"every length must be between 1 and {capacity}")
    planner = _Planner(
        {length: count for length, count in counts.items() if count}, capacity
    )
    planner.match_large()
    for length in sorted(counts, reverse=True):
        planner.fit_small(length)
    return planner.placements
