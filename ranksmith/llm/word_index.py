"""A full-text index over word ids that searches in both directions.

The texts of a shard are one sequence of ids, with 0 between passages.  The
index keeps the id before each suffix, in the order of the suffixes, which is
the Burrows-Wheeler transform; the same for the reversed sequence serves the
other direction.  All places where a phrase occurs are an interval of rows in
each of the two orders, and the ids beside an interval are the words that
extend the phrase.  Suffixes are only sorted by their first ``depth`` ids, which
is enough for phrases of that length.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np


@dataclass
class Phrases:
    """Phrases as intervals: first rows in text order and in reversed order, and the number of occurrences."""

    forward: np.ndarray
    backward: np.ndarray
    counts: np.ndarray


def _suffix_order(ids: np.ndarray, depth: int) -> np.ndarray:
    """Places in ``ids`` sorted by the ``depth`` ids from there on, as if the sequence were a ring."""
    ranks, known = ids.astype(np.int64), 1
    while known * 2 < depth:
        pairs = ranks * (ranks.max() + 1) + np.roll(ranks, -known)
        order = np.argsort(pairs)
        steps = np.zeros(len(ids), np.int64)
        steps[1:] = np.diff(pairs[order]) != 0
        ranks = np.empty_like(steps)
        ranks[order] = np.cumsum(steps)
        known *= 2
    return np.argsort(ranks * (ranks.max() + 1) + np.roll(ranks, -known)) if depth > 1 else np.argsort(ranks)


class _Direction:
    """The ids before the sorted suffixes, and where each of them comes to lie when it is put in front."""

    def __init__(self, ids: np.ndarray, depth: int):
        self.order = _suffix_order(ids, depth)
        self.before = ids[self.order - 1]
        self.sorted = np.sort(self.before.astype(np.int64) * len(ids) + np.arange(len(ids)))

    def extended(self, starts: np.ndarray, other: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every way to put one word before phrases: their new rows in this and in the other order, and counts."""
        size = len(self.before)
        ends = np.cumsum(counts)
        owner = np.repeat(np.arange(len(starts)), counts)
        rows = np.arange(len(owner)) + np.repeat(starts - ends + counts, counts)
        found = np.sort(owner * (int(self.before.max()) + 1) + self.before[rows])
        first = np.flatnonzero(np.diff(found, prepend=-1))
        owner, word = np.divmod(found[first], int(self.before.max()) + 1)
        # The other order has the extensions of one phrase side by side, sorted by the added word.
        beside = other[owner] + first - (ends - counts)[owner]
        new = np.searchsorted(self.sorted, word * size + starts[owner])
        is_word = word > 0
        return new[is_word], beside[is_word], np.diff(first, append=len(found))[is_word]


class WordIndex:
    """Index over ``ids``, which start and end with 0, for phrases of up to ``depth`` words."""

    def __init__(self, ids: np.ndarray, depth: int):
        self.ids = ids
        self.depth = depth
        self._forward = _Direction(ids, depth)

    @cached_property
    def _backward(self) -> _Direction:
        return _Direction(self.ids[::-1], self.depth)

    def words(self) -> Phrases:
        """All phrases of one word."""
        counts = np.bincount(self.ids)
        starts = np.cumsum(counts) - counts
        return Phrases(starts[1:], starts[1:], counts[1:])

    def extend_left(self, phrases: Phrases) -> Phrases:
        """All phrases that have one word more at the front."""
        forward, backward, counts = self._forward.extended(phrases.forward, phrases.backward, phrases.counts)
        return Phrases(forward, backward, counts)

    def extend_right(self, phrases: Phrases) -> Phrases:
        """All phrases that have one word more at the end."""
        backward, forward, counts = self._backward.extended(phrases.backward, phrases.forward, phrases.counts)
        return Phrases(forward, backward, counts)

    def spelled(self, phrases: Phrases, length: int) -> np.ndarray:
        """The ids of each phrase, one row of ``length`` for each."""
        return self.ids[self._forward.order[phrases.forward][:, None] + np.arange(length)]
