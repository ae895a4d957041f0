"""Vectorised polynomial fingerprints of words, word runs and byte runs."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    row = np.full(size, base, np.uint64)
    row[0] = 1
    return np.multiply.accumulate(row)


def _tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(1 << 20, 1 << int(length).bit_length())
    return _powers(BASE, size)[:length], _powers(INVERSE, size)[:length]


def mixed(values: np.ndarray) -> np.ndarray:
    """The values spread over all 64 bits, one to one."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Sums:
    """Running sums that give the fingerprint of any stretch of a sequence."""

    def __init__(self, values: np.ndarray):
        powers, self.inverse = _tables(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=self.sums[1:])

    def stretches(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def runs(self, length: int) -> np.ndarray:
        """Fingerprints of all stretches of one length, by start."""
        if len(self.sums) <= length:
            return np.zeros(0, np.uint64)
        return mixed((self.sums[length:] - self.sums[:-length]) * self.inverse[: len(self.sums) - length])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all white-space-separated words, and where each row's words start (one more for the end)."""
    space = np.ones(len(data) + 1, bool)
    space[:-1] = SPACES[data]
    opens = ~space[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    joined = first[(first > 0)]
    before = np.ones(len(data), bool)
    before[1:] = space[:-2]
    before[joined] = True
    starts = np.flatnonzero(opens & before)
    after = space[1:].copy()
    after[joined - 1] = True
    ends = np.flatnonzero(opens & after) + 1
    return Sums(data).stretches(starts, ends), np.searchsorted(starts, offsets)
