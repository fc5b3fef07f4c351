"""Hashes of every window of a sequence at once.

A window's hash is a polynomial in a fixed odd base modulo 2**64 over random
values of its elements.  With running sums, the hash of any window is a
difference of two sums, so all windows of one length take a few array steps.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def byte_values(seed: int) -> np.ndarray:
    """A fixed random 64-bit value for each byte."""
    return np.random.default_rng(seed).integers(1, 2**64, 256, np.uint64)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _table_size(n: int) -> int:
    """Sizes in powers of two, so that few tables are kept."""
    return max(1 << 16, 1 << int(n).bit_length())


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all of their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Windows:
    """Window hashes over one sequence of random element values."""

    def __init__(self, values: np.ndarray):
        self._size = _table_size(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(_BASE, self._size)[: len(values)], out=self._sums[1:])

    def at(self, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Hashes of the windows of ``length`` elements at ``starts``."""
        return mixed((self._sums[starts + length] - self._sums[starts]) * _powers(_INVERSE, self._size)[starts])

    def every(self, length: int) -> np.ndarray:
        """Hashes of all windows of ``length``, by start."""
        n = max(0, len(self._sums) - length)
        return mixed((self._sums[length:] - self._sums[:n]) * _powers(_INVERSE, self._size)[:n])
