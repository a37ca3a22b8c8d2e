"""Bin packing of chunk lengths into fixed-length sequences.

The planner uses only the histogram of chunk lengths, so the plan's size and cost depend on the sequence length
rather than the corpus size.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Mapping
from itertools import combinations_with_replacement
from typing import NamedTuple


class PackingPattern(NamedTuple):
    """A combination of chunk ``lengths`` and the number of ``sequences`` packed with it."""

    lengths: tuple[int, ...]
    sequences: int


class _ComplementIndex:
    """Lookup tables from a gap size to the available single lengths, pairs and triples that fill it exactly."""

    def __init__(self, length_counts: Counter, capacity: int):
        self.stock = length_counts
        self.lengths = sorted(length_counts)
        # Index the shorter length of each pair by the pair's sum. The most balanced pair is stored last and tried
        # first, which reserves short chunks for small gaps that nothing else can fill.
        self.pairs = defaultdict(list)
        for shorter, longer in combinations_with_replacement(self.lengths, 2):
            if shorter + longer < capacity:
                self.pairs[shorter + longer].append(shorter)
        # Index the shortest length of each triple by the triple's sum; the other two come from the pair index.
        self.triples = {
            gap: [
                length
                for length in self.lengths[: bisect_right(self.lengths, gap // 3)]
                if gap - length in self.pairs
            ]
            for gap in range(capacity)
        }

    def available(self, lengths: tuple[int, ...]) -> int:
        """Return how many times this combination can be built from the remaining chunks."""
        return min(self.stock[length] // lengths.count(length) for length in lengths)

    def _with_pair(self, selected: tuple[int, ...], gap: int) -> tuple[int, ...] | None:
        candidates = self.pairs.get(gap, [])
        for idx in reversed(range(len(candidates))):
            pair = gap - candidates[idx], candidates[idx]
            if not self.available(pair):
                del candidates[idx]
            elif self.available(selected + pair):
                return selected + pair
        return None

    def complete(
        self, selected: tuple[int, ...], gap: int, allow_combinations: bool
    ) -> tuple[int, ...] | None:
        """Extend ``selected`` to fill ``gap`` exactly, or return None if that is not possible.

        Tries a single length first, then a pair or a triple if ``allow_combinations`` is set.
        """
        with_single = (*selected, gap) if gap else selected
        if self.available(with_single):
            return with_single
        if not allow_combinations:
            return None
        shortest_lengths = filter(self.stock.get, reversed(self.triples[gap]))
        triples = (
            self._with_pair((*selected, length), gap - length)
            for length in shortest_lengths
        )
        return self._with_pair(selected, gap) or next(filter(None, triples), None)

    def extend(self, selected: tuple[int, ...], gap: int) -> tuple[int, ...] | None:
        """Return ``selected`` plus the longest available length that fits in ``gap``, or None if none fits."""
        candidates = filter(
            self.stock.get, reversed(self.lengths[: bisect_right(self.lengths, gap)])
        )
        return next(
            filter(self.available, ((*selected, length) for length in candidates)), None
        )


def pack_exact_fit(
    length_counts: Mapping[int, int], capacity: int, combine_from: int
) -> tuple[list[PackingPattern], Counter]:
    """Return the patterns that fill a sequence exactly, built longest chunk first, and the residual chunk counts.

    If a gap has no exact complement, the longest chunk that fits is added and the lookup is retried. Gaps smaller
    than ``combine_from`` use only single-chunk complements.
    """
    remaining = Counter(length_counts)
    residual = Counter()
    patterns = []
    complements = _ComplementIndex(remaining, capacity)

    def fill_sequence(selected: tuple[int, ...]) -> tuple[int, ...]:
        while gap := capacity - sum(selected):
            extended = complements.complete(
                selected, gap, gap >= combine_from
            ) or complements.extend(selected, gap)
            if not extended:
                break
            selected = extended
        return selected

    for first_length in sorted(remaining, reverse=True):
        while remaining[first_length]:
            lengths = fill_sequence((first_length,))
            num_sequences = complements.available(lengths)
            used_counts = {
                length: per_sequence * num_sequences
                for length, per_sequence in Counter(lengths).items()
            }
            remaining.subtract(used_counts)
            if sum(lengths) == capacity:
                patterns.append(PackingPattern(lengths, num_sequences))
            else:
                residual.update(used_counts)
    return patterns, residual


def pack_best_fit(
    length_counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack chunks using best-fit decreasing. Sequences with the same pattern are processed as a group."""
    groups: list[tuple[int, tuple[int, ...], int]] = []
    for length in sorted(length_counts, reverse=True):
        remaining = length_counts[length]
        while remaining:
            idx = bisect_left(groups, (length,))
            gap, lengths, num_sequences = (
                groups.pop(idx) if idx < len(groups) else (capacity, (), remaining)
            )
            per_sequence = min(gap // length, remaining)
            num_filled = min(num_sequences, remaining // per_sequence)
            insort(
                groups,
                (
                    gap - per_sequence * length,
                    lengths + (length,) * per_sequence,
                    num_filled,
                ),
            )
            if lengths and num_filled < num_sequences:
                insort(groups, (gap, lengths, num_sequences - num_filled))
            remaining -= per_sequence * num_filled
    return [
        PackingPattern(lengths, num_sequences) for _, lengths, num_sequences in groups
    ]


def plan_sequences(
    length_counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Return patterns that use every chunk exactly once: exact fits first, then best fit for the residual chunks.

    When short chunks are scarce, using two or three on a small gap can leave longer chunks without a complement. The
    planner therefore tries several ``combine_from`` thresholds and returns the plan with the fewest sequences.
    """
    exact_fits = (
        pack_exact_fit(length_counts, capacity, threshold)
        for threshold in (0, capacity // 4, capacity // 2)
    )
    plans = (
        exact_patterns + pack_best_fit(residual, capacity)
        for exact_patterns, residual in exact_fits
    )
    return min(plans, key=lambda plan: sum(pattern.sequences for pattern in plan))
