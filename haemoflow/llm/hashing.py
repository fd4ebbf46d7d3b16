"""Hashes of many values at once, and a hash table on arrays."""

from __future__ import annotations

import numpy as np

_FREE = np.int64(-(2**63))
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each bit depends on all."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xC2B2AE3D27D4EB4F)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x165667B19E3779F9)
    return x ^ x >> np.uint64(31)


def placed(values: np.ndarray, place: np.ndarray) -> np.ndarray:
    """A 64-bit value for each sign at its place in a word; their sum is a print of the word.

    Every place has a key of its own.  Powers of one number instead would give
    equal sums to some different words, whatever the number.
    """
    keys = mix(np.arange(1, (int(place.max()) if len(place) else 0) + 2, dtype=np.uint64) * _SPREAD)
    return mix(values.astype(np.uint64) + keys[place])


class HashIndex:
    """Maps distinct int64 keys to int64 values with open addressing; unknown keys give -1."""

    def __init__(self, capacity: int) -> None:
        self.bits = max(8, int(2 * capacity - 1).bit_length())
        self.keys = np.full(1 << self.bits, _FREE, np.int64)
        self.values = np.full(1 << self.bits, -1, np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * _SPREAD >> np.uint64(64 - self.bits)).view(np.int64)

    def add(self, keys: np.ndarray, values: np.ndarray) -> HashIndex:
        """Insert keys that aren't in the table yet."""
        slot = self._slots(keys)
        while len(keys):
            free = self.keys[slot] == _FREE
            self.keys[slot[free]] = keys[free]
            placed = free & (self.keys[slot] == keys)
            self.values[slot[placed]] = values[placed]
            keys, values = keys[~placed], values[~placed]
            slot = slot[~placed] + 1 & (1 << self.bits) - 1
        return self

    def get(self, keys: np.ndarray) -> np.ndarray:
        slot = self._slots(keys)
        there = self.keys[slot]
        out = np.where(there == keys, self.values[slot], -1)
        left = np.flatnonzero((there != keys) & (there != _FREE))
        slot = slot[left]
        while len(left):
            slot = slot + 1 & (1 << self.bits) - 1
            there = self.keys[slot]
            hit = there == keys[left]
            out[left[hit]] = self.values[slot[hit]]
            on = ~hit & (there != _FREE)
            left, slot = left[on], slot[on]
        return out
