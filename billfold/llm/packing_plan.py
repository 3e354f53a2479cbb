"""Plans sequence packing from a histogram of piece lengths.

Each sequence starts with the longest remaining piece. Lookup tables of the sums of one, two and
three available lengths show whether the remaining space can be filled exactly, and that combination
is repeated as often as the counts allow. Pieces without an exact complement fall back to best-fit
decreasing. Running time and plan size depend on the capacity, not on the number of pieces.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

MAX_COMPLEMENT = 3


class PackingPattern(NamedTuple):
    """`repeats` sequences that each hold `lengths[n]` pieces of length n."""

    lengths: Counter
    repeats: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack exactly counts[n] pieces of each length n into patterns of at most `capacity` tokens."""
    remaining = _RemainingPieces(counts, capacity)
    exact_patterns, residual_counts = [], {}
    for longest in sorted(counts, reverse=True):
        while remaining.counts[longest]:
            if lengths := remaining.fill_exactly(longest):
                exact_patterns.append(
                    PackingPattern(lengths, remaining.consume(lengths))
                )
            else:
                residual_counts[longest] = remaining.consume(Counter([longest]))
    return exact_patterns + best_fit_decreasing(residual_counts, capacity)


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Place each piece, longest first, in the tightest gap, filling identical sequences in bulk."""
    by_gap: dict[int, list[PackingPattern]] = defaultdict(list)
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            gap = next(
                (gap for gap in range(length, capacity) if by_gap.get(gap)), capacity
            )
            target = (
                by_gap[gap].pop()
                if gap < capacity
                else PackingPattern(Counter(), remaining)
            )
            per_sequence = min(gap // length, remaining)
            n_filled = min(target.repeats, remaining // per_sequence)
            extended = PackingPattern(
                target.lengths + Counter({length: per_sequence}), n_filled
            )
            by_gap[gap - per_sequence * length].append(extended)
            if target.lengths and n_filled < target.repeats:
                by_gap[gap].append(
                    PackingPattern(target.lengths, target.repeats - n_filled)
                )
            remaining -= per_sequence * n_filled
    return [pattern for gap in sorted(by_gap) for pattern in by_gap[gap]]


class _RemainingPieces:
    """Tracks unplaced pieces. ways[k][s] counts the k-tuples of their lengths that sum to s."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(counts)] = list(counts.values())
        self.ways = np.zeros((MAX_COMPLEMENT + 1, capacity + 1), np.int64)
        self.ways[0, 0] = 1
        for length in counts:
            self._reindex(length, +1)

    def fill_exactly(self, longest: int) -> Counter | None:
        """Return available lengths, including `longest`, that sum to the capacity, or None."""
        chosen = Counter([longest])
        gap = self.capacity - longest
        while gap:
            for size in range(1, MAX_COMPLEMENT + 1):
                for complement in self._with_sum(gap, size, longest):
                    if self._repeats(lengths := chosen + Counter(complement)):
                        return lengths
            # The gap may need more than three pieces, so add the longest one that fits and retry.
            candidates = np.flatnonzero(self.counts[: gap + 1])[::-1].tolist()
            filler = next((n for n in candidates if self.counts[n] > chosen[n]), None)
            if filler is None:
                return None
            chosen[filler] += 1
            gap -= filler
        return chosen

    def consume(self, lengths: Counter) -> int:
        """Remove as many copies of a combination as are available, and return that count."""
        repeats = self._repeats(lengths)
        for length, count in lengths.items():
            self.counts[length] -= count * repeats
            if not self.counts[length]:
                self._reindex(length, -1)
        return repeats

    def _repeats(self, lengths: Counter) -> int:
        return int(
            min(self.counts[length] // count for length, count in lengths.items())
        )

    def _with_sum(
        self, total: int, size: int, max_length: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield non-increasing tuples of `size` lengths that sum to `total`.

        Balanced tuples come first, to conserve the short pieces.
        """
        if not self.ways[size, total]:
            return
        if size == 0:
            yield ()
            return
        candidates = np.arange(-(-total // size), min(max_length, total) + 1)
        is_feasible = (self.counts[candidates] > 0) & (
            self.ways[size - 1, total - candidates] > 0
        )
        for length in candidates[is_feasible].tolist():
            for rest in self._with_sum(total - length, size - 1, length):
                yield length, *rest

    def _reindex(self, length: int, sign: int) -> None:
        """Add or remove a length. As polynomials, ways[k] = S^k becomes (S +- x^length)^k."""
        for size in range(MAX_COMPLEMENT, 0, -1):
            coefficient = 1
            for power in range(1, min(size, self.capacity // length) + 1):
                coefficient = coefficient * sign * (size - power + 1) // power
                shift = power * length
                self.ways[size, shift:] += (
                    coefficient * self.ways[size - power, :-shift]
                )
