"""Sequence packing plans computed from a histogram of piece lengths.

The histogram has at most one entry per length, and each step plans as many identical sequences as
possible at once. Runtime and plan size therefore depend on the capacity, not on the corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from math import comb
from typing import NamedTuple

import numpy as np

MAX_COMPLEMENT = 3


class SequenceLayout(NamedTuple):
    """A layout shared by ``copies`` sequences; ``pieces`` maps length to count per sequence."""

    pieces: Counter[int]
    copies: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[SequenceLayout]:
    """Plan sequence layouts for ``counts[length]`` pieces of each length from 1 to ``capacity``.

    Each sequence starts with the longest remaining piece and is completed by up to three others
    that fill it exactly. Pieces with no exact fit are packed afterwards by best-fit decreasing.
    """
    inventory = _PieceInventory(counts, capacity)
    layouts, residual = [], {}
    for length in sorted(counts, reverse=True):
        while inventory.counts[length] and (layout := inventory.exact_layout(length)):
            inventory.take(layout)
            layouts.append(layout)
        if remaining := int(inventory.counts[length]):
            inventory.take(SequenceLayout(Counter([length]), remaining))
            residual[length] = remaining
    return layouts + best_fit_decreasing(residual, capacity)


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[SequenceLayout]:
    """Assign each piece, longest first, to the fullest sequence that has room for it."""

    def free_space(layout: SequenceLayout) -> int:
        return capacity - sum(length * n for length, n in layout.pieces.items())

    bins = [SequenceLayout(Counter(), sum(counts.values()))]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            layout = bins.pop(bisect_left(bins, length, key=free_space))
            per_bin = min(free_space(layout) // length, remaining)
            n_bins = min(layout.copies, remaining // per_bin)
            insort(
                bins,
                SequenceLayout(layout.pieces + Counter({length: per_bin}), n_bins),
                key=free_space,
            )
            if n_bins < layout.copies:
                insort(
                    bins,
                    SequenceLayout(layout.pieces, layout.copies - n_bins),
                    key=free_space,
                )
            remaining -= n_bins * per_bin
    return [layout for layout in bins if layout.pieces]


class _PieceInventory:
    """Counts of unassigned pieces, with a k-sum lookup table for each combination size.

    ``_sums[k][s]`` counts the ways in which ``k`` available lengths sum to ``s``. One lookup shows
    whether a gap can be filled exactly, and the table for ``k - 1`` identifies the lengths to use.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self._capacity = capacity
        self.counts = np.array(
            [counts.get(length, 0) for length in range(capacity + 1)], np.int64
        )
        self._sums = [(np.arange(capacity + 1) == 0).astype(np.int64)]
        for _ in range(MAX_COMPLEMENT):
            self._sums.append(
                np.convolve(self._sums[-1], self.counts > 0)[: capacity + 1]
            )

    def exact_layout(self, longest: int) -> SequenceLayout | None:
        """Find an exact-fit layout using length ``longest``, with as many copies as possible."""
        min_count = max(-(-self._capacity // longest) - MAX_COMPLEMENT, 1)
        for n_longest in range(
            min_count, min(self._capacity // longest, self.counts[longest]) + 1
        ):
            gap = self._capacity - n_longest * longest
            for size in range(MAX_COMPLEMENT + 1):
                for complement in self._complements(gap, size, longest):
                    pieces = Counter([longest] * n_longest + complement)
                    if copies := min(
                        int(self.counts[length]) // n for length, n in pieces.items()
                    ):
                        return SequenceLayout(pieces, copies)
        return None

    def take(self, layout: SequenceLayout) -> None:
        """Remove a layout's pieces and update the sum tables for any exhausted length."""
        for length, n in layout.pieces.items():
            self.counts[length] -= n * layout.copies
            if not self.counts[length]:
                for size in range(1, MAX_COMPLEMENT + 1):
                    for uses in range(1, size + 1):
                        table = self._sums[size][uses * length :]
                        table -= (
                            comb(size, uses) * self._sums[size - uses][: len(table)]
                        )

    def _complements(self, gap: int, size: int, max_length: int) -> Iterator[list[int]]:
        """Yield descending lists of ``size`` lengths that sum to ``gap``, most frequent first."""
        if not self._sums[size][gap]:
            return
        if not size:
            yield []
            return
        lengths = np.arange(-(-gap // size), min(gap, max_length) + 1)
        lengths = lengths[
            (self.counts[lengths] > 0) & (self._sums[size - 1][gap - lengths] > 0)
        ]
        for first in lengths[np.argsort(-self.counts[lengths], kind="stable")].tolist():
            for rest in self._complements(gap - first, size - 1, first):
                yield [first, *rest]
