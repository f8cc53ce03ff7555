"""Vectorized lookup of short byte strings packed into 64-bit integers."""

from __future__ import annotations

import numpy as np

_MIX = np.uint64(0x9E3779B97F4A7C15)


class GramTable:
    """Maps distinct 64-bit keys to their positions, many keys at a time."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys.astype(np.uint64)
        bits = max(4, int(2 * len(keys) + 1).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), np.int64((1 << bits) - 1)
        self.slots = np.full(1 << bits, -1, dtype=np.int32)
        waiting = np.arange(len(keys))
        at = self._home(self.keys)
        while waiting.size:
            free = self.slots[at] < 0
            self.slots[at[free]] = waiting[free]
            left = self.slots[at] != waiting
            waiting, at = waiting[left], (at[left] + 1) & self.mask

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _MIX) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1, dtype=np.int32)
        at = self._home(keys)
        found = self.slots[at]
        open_ = np.flatnonzero((found >= 0) & (self.keys[found] != keys))
        while open_.size:
            at[open_] = (at[open_] + 1) & self.mask
            found[open_] = self.slots[at[open_]]
            there = found[open_]
            open_ = open_[(there >= 0) & (self.keys[there] != keys[open_])]
        return found


def packed(data: np.ndarray, length: int) -> np.ndarray:
    """For each byte, the ``length`` bytes that end there as one integer; zeros stand before the start."""
    out = data.astype(np.uint64)
    for back in range(1, min(length, len(data))):
        out[back:] |= data[:-back].astype(np.uint64) << np.uint64(8 * back)
    return out


def last_bytes(grams: np.ndarray, length: int) -> np.ndarray:
    return grams & np.uint64((1 << (8 * length)) - 1)
