"""Minimal perfect hashing of a set of whole numbers, vectorised.

Every key draws a place in a bit array of `ROOM` bits per key. Those that are
alone in theirs are done; the others try again in the next, smaller array. A
key's number is the count of set bits before its own, so n keys get the numbers
0 to n - 1 from about three bits each. Other values also get some number (or
none), so callers compare the key that is stored under it.
"""

from __future__ import annotations

import numpy as np

from .words import mix

ROOM = 2.0


class MinimalHash:
    def __init__(self, keys: np.ndarray):
        """`keys`: distinct, not negative."""
        self.sizes: list[int] = []
        words = []
        left = keys.astype(np.uint64)
        while len(left):
            size = -(-int(len(left) * ROOM) // 64) * 64
            place = self._place(left, len(self.sizes), size)
            alone = np.bincount(place, minlength=size) == 1
            words.append(np.packbits(alone, bitorder="little").view("<u8"))
            self.sizes.append(size)
            left = left[~alone[place]]
        self.bits = np.concatenate(words) if words else np.empty(0, np.uint64)
        ones = np.bitwise_count(self.bits).astype(np.int64)
        self.before = np.cumsum(ones) - ones

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 for some of the values that are no keys."""
        out = np.full(len(keys), -1, dtype=np.int64)
        left, first = np.arange(len(keys)), 0
        values = keys.astype(np.uint64)
        for level, size in enumerate(self.sizes):
            place = self._place(values[left], level, size) + first
            word, bit = self.bits[place >> 6], (place & 63).astype(np.uint64)
            found = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[found]] = (self.before[place >> 6] + below)[found]
            left, first = left[~found], first + size
            if not len(left):
                break
        return out
