"""Vectorised hashing of words and spans, and a numpy hash table, for code inside Arrow tasks.

A word's hash is a polynomial over its UTF-8 bytes modulo 2**64.  Prefix sums
give every word of a text at once: the span's share of the sum times the
inverse power of its start.  ``mix`` then spreads the bits.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 9, 10, 11, 12, 13]] = True
#: ASCII characters other than letters and digits.
NOT_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


class _Powers:
    """Powers of BASE and of its inverse, extended when a longer text comes."""

    def __init__(self) -> None:
        self.up = np.ones(1, dtype=np.uint64)
        self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.up) < n:
            size = np.uint64(pow(BASE, len(self.up), 1 << 64)), np.uint64(pow(INVERSE, len(self.up), 1 << 64))
            self.up = np.concatenate([self.up, self.up * size[0]])
            self.down = np.concatenate([self.down, self.down * size[1]])
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any of them can serve as a bucket number."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(data: bytes, between: np.ndarray = SPACE) -> np.ndarray:
    """One 64-bit hash for each run of bytes other than those marked in ``between``, in order."""
    if not data:
        return np.zeros(0, dtype=np.uint64)
    raw = np.frombuffer(data, dtype=np.uint8)
    inside = np.zeros(len(raw) + 2, dtype=np.int8)
    inside[1:-1] = ~between[raw]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    up, down = _POWERS.upto(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def gram_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """One hash for each run of ``k`` consecutive word hashes; order matters."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(k):
        out = out * np.uint64(BASE) + words[i : i + n]
    return mix(out)


class HashTable:
    """A read-only map from 64-bit keys to numbers, looked up for whole arrays at a time."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        bits = max(4, int(np.ceil(np.log2(max(1, len(keys)) * 4))))
        self.mask = np.uint64((1 << bits) - 1)
        self.keys = np.zeros(1 << bits, dtype=np.uint64)
        self.slots = np.full(1 << bits, -1, dtype=np.int64)
        self.values = np.asarray(values)
        self.probes = 0
        left = np.arange(len(keys))
        at = mix(keys) & self.mask
        while len(left):
            free = self.slots[at[left]] < 0
            _, first = np.unique(at[left][free], return_index=True)
            placed = left[free][first]
            self.slots[at[placed]] = placed
            self.keys[at[placed]] = keys[placed]
            left = np.setdiff1d(left, placed, assume_unique=True)
            at[left] = (at[left] + np.uint64(1)) & self.mask
            self.probes += 1

    def get(self, keys: np.ndarray, default) -> np.ndarray:
        """The value of every key, or ``default`` where the table has none."""
        out = np.full(len(keys), default, dtype=self.values.dtype)
        left, at = np.arange(len(keys)), mix(keys) & self.mask
        for _ in range(self.probes):
            found = self.slots[at]
            hit = (found >= 0) & (self.keys[at] == keys)
            out[left[hit]] = self.values[found[hit]]
            on = (found >= 0) & ~hit
            if not on.any():
                break
            left, keys, at = left[on], keys[on], (at[on] + np.uint64(1)) & self.mask
        return out
