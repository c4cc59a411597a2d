"""Minimal perfect hashing of 64-bit keys, vectorised.

Each level is a row of bits, two for every key left. A key that has its bit to itself
stays on that level; the others go on to the next. A key's number is the count of set
bits before its own, so n keys get the numbers 0 to n - 1 at about 5 bits a key.
"""

from __future__ import annotations

import numpy as np

from helioflow.llm.words import mix

_STEP = 0x9E3779B97F4A7C15


def _slots(keys: np.ndarray, level: int, words: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """The word and the bit of each key on a level of so many 64-bit words."""
    hashes = mix(keys + np.uint64(_STEP * (level + 1) & 0xFFFFFFFFFFFFFFFF))
    at = (hashes >> np.uint64(32)) * (np.asarray(words, dtype=np.uint64) << np.uint64(6)) >> np.uint64(32)
    return (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)


def build(keys: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Words of each level, and all levels' words, for distinct keys (fewer than 2**31)."""
    sizes, levels = [], [np.empty(0, dtype="<u8")]
    while len(keys):
        size = len(keys) // 32 + 1
        word, bit = _slots(keys, len(sizes), size)
        at = word << 6 | bit.astype(np.int64)
        alone = np.bincount(at, minlength=size << 6) == 1
        sizes.append(size)
        levels.append(np.packbits(alone, bitorder="little").view("<u8"))
        keys = keys[~alone[at]]
    return sizes, np.concatenate(levels)


class PerfectHash:
    """Numbers for the keys of several parts, each with levels of its own; part after part."""

    def __init__(self, sizes: list[list[int]], bits: np.ndarray):
        levels = max(map(len, sizes), default=0)
        #: Words of each level of each part, and where they begin.
        self.sizes = np.array([s + [0] * (levels - len(s)) for s in sizes], dtype=np.int64).reshape(len(sizes), levels)
        ends = np.cumsum(self.sizes.ravel()).reshape(self.sizes.shape)
        self.begins = ends - self.sizes
        self.bits = bits
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])

    def __call__(self, keys: np.ndarray, parts: np.ndarray) -> np.ndarray:
        """The number of each key; for keys that were not built in, -1 or any number."""
        out = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level in range(self.sizes.shape[1]):
            size = self.sizes[parts, level]
            if not size.all():
                some = size > 0
                left, keys, parts, size = left[some], keys[some], parts[some], size[some]
            word, bit = _slots(keys, level, size)
            word += self.begins[parts, level]
            bits = self.bits[word]
            hit = (bits >> bit & np.uint64(1)).astype(bool)
            below = bits[hit] & (np.uint64(1) << bit[hit]) - np.uint64(1)
            out[left[hit]] = self.before[word[hit]] + np.bitwise_count(below)
            left, keys, parts = left[~hit], keys[~hit], parts[~hit]
        return out
