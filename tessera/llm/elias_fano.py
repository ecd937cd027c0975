"""Ascending integers in Elias-Fano form, read by numpy for many queries at once.

The low bits of each number are stored as they are.  The high bits are stored as a bit
vector with a 1 for each number and a 0 after each possible high part, which takes about two
bits per number.  A small directory of the ones before each 64-bit word finds a place in it.
"""

from __future__ import annotations

import numpy as np


#: Choices for the number of low bits, with the type that holds them.
_LOW = ((8, np.uint8), (16, np.uint16), (32, np.uint32), (48, np.uint64))


def encode(values: np.ndarray, limit: int, name: str) -> dict[str, np.ndarray]:
    """Arrays that hold the ascending ``values``, all below ``limit``."""
    ideal = np.log2(max(limit, 1) / max(len(values), 1)) if limit > len(values) else 0
    low_bits, kind = next((b, k) for b, k in _LOW if ideal <= b or b == 48)
    values = values.astype(np.uint64)
    places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(len(values))
    bits = np.zeros((len(values) + (limit >> low_bits) + 2 + 63) // 64 * 64, np.uint8)
    bits[places] = 1
    high = np.packbits(bits, bitorder="little").view(np.uint64)
    ones = np.concatenate([[0], np.cumsum(np.bitwise_count(high), dtype=np.int64)])
    return {f"{name}_low": values.astype(kind), f"{name}_high": high, f"{name}_ones": ones.astype(np.uint32)}


def find_between(keys: np.ndarray, wanted: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """Place of each ``wanted`` key within its own ascending stretch of ``keys``, or -1."""
    lo, end, hi = lo.copy(), hi, hi.copy()
    todo = np.flatnonzero(lo < hi)
    while len(todo):
        middle = (lo[todo] + hi[todo]) // 2
        below = keys[middle] < wanted[todo]
        lo[todo[below]] = middle[below] + 1
        hi[todo[~below]] = middle[~below]
        todo = todo[lo[todo] < hi[todo]]
    found = np.full(len(lo), -1)
    inside = np.flatnonzero(lo < end)
    inside = inside[keys[lo[inside]] == wanted[inside]]
    found[inside] = lo[inside]
    return found


class EliasFano:
    """Reads the arrays made by ``encode``, which may be memory-mapped."""

    def __init__(self, arrays: dict[str, np.ndarray], name: str):
        self.low, self.high = arrays[f"{name}_low"], arrays[f"{name}_high"]
        self.low_bits = np.uint64(min(8 * self.low.dtype.itemsize, 48))
        self.ones = arrays[f"{name}_ones"].astype(np.int64)
        self.zeros = 64 * np.arange(len(self.ones)) - self.ones

    def _select(self, nth: np.ndarray, before: np.ndarray, flip: bool) -> np.ndarray:
        """Position of the ``nth`` 1 (or 0, if ``flip``) of the bit vector."""
        word = np.searchsorted(before, nth, "right") - 1
        bits, nth = self.high[word], (nth - before[word]).astype(np.uint8)
        bits, place = ~bits if flip else bits.copy(), 64 * word
        for step in (32, 16, 8, 4, 2, 1):
            count = np.bitwise_count(bits & np.uint64((1 << step) - 1))
            beyond = nth >= count
            nth = np.where(beyond, nth - count, nth)
            bits = np.where(beyond, bits >> np.uint64(step), bits)
            place += step * beyond
        return place

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        high = (self._select(at, self.ones, False) - at).astype(np.uint64)
        return ((high << self.low_bits) | self.low[at].astype(np.uint64)).astype(np.int64)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Place of each wanted number, or -1."""
        high = (wanted >> self.low_bits).astype(np.int64)
        end = self._select(high, self.zeros, True) - high
        start = np.where(high > 0, self._select(np.maximum(high - 1, 0), self.zeros, True) - high + 1, 0)
        return find_between(self.low, wanted.astype(self.low.dtype), start, end)
