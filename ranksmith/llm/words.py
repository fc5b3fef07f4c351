"""Words as hashes, for whole runs of texts at once."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np

from ranksmith.llm.rolling import Windows, byte_values

_BITS = 1 << 22


@lru_cache(maxsize=1)
def _word_bytes() -> tuple[np.ndarray, np.ndarray]:
    """Which bytes belong to words (ASCII letters and digits, all of non-ASCII), and their values without case."""
    code = np.arange(256)
    upper = (code >= ord("A")) & (code <= ord("Z"))
    values = byte_values(1)
    values[upper] = values[code[upper] + 32]
    digit, lower = (code >= ord("0")) & (code <= ord("9")), (code >= ord("a")) & (code <= ord("z"))
    return digit | lower | upper | (code >= 128), values


def word_hashes(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of the rows' texts, and how many words each row has."""
    offsets = offsets - offsets[0]
    in_word, values = _word_bytes()
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = in_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    counts = np.diff(np.searchsorted(starts, offsets))
    return Windows(values[data]).at(starts, ends - starts), counts


@dataclass
class HashTable:
    """Sorted hashes with a bitmap in front, which answers most misses."""

    keys: np.ndarray
    seen: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.seen = np.zeros(_BITS, bool)
        self.seen[self.keys & np.uint64(_BITS - 1)] = True

    def rows(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the hashes that are in the table, and their rows there."""
        maybe = np.flatnonzero(self.seen[hashes & np.uint64(_BITS - 1)])
        row = np.searchsorted(self.keys, hashes[maybe])
        found = self.keys[np.minimum(row, len(self.keys) - 1)] == hashes[maybe]
        return maybe[found], row[found]
