"""Hashed word shingles of whole texts and their MinHash signatures."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

MIX = 0x9E3779B97F4A7C15  # an odd multiplier, 2**64 divided by the golden ratio
BLOCK = 1 << 15


class ShingleHasher:
    """Turns a text into the sorted distinct 64-bit hashes of its shingles of ``width`` words.

    Words are separated by ASCII white space, and A-Z count as a-z. A text with fewer words is one
    shingle; a text without words has none.
    """

    def __init__(self, width: int = 5):
        self.width = width

    def hashes(self, text: str | None) -> np.ndarray:
        words = (text or "").encode().lower().split()
        codes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        if not len(codes):
            return codes
        width = min(self.width, len(codes))
        joined = np.full(len(codes) - width + 1, width, np.uint64)
        for i in range(width):
            joined = (joined ^ (joined >> np.uint64(29))) * np.uint64(MIX) + codes[i : len(codes) - width + 1 + i]
        return np.unique(joined ^ (joined >> np.uint64(32)))


class MinHasher:
    """``size`` minima of universal hash functions ``a * x + b``, upper 32 bits."""

    def __init__(self, size: int, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.a = draw.integers(1, 2**63, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.b = draw.integers(0, 2**63, size, dtype=np.uint64)

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """One row of minima for each set; no set may be empty."""
        found = np.empty((len(sets), len(self.a)), np.uint32)
        at = 0
        while at < len(sets):
            stop, n = at + 1, len(sets[at])
            while stop < len(sets) and n + len(sets[stop]) <= BLOCK:
                n += len(sets[stop])
                stop += 1
            joined = np.concatenate(sets[at:stop])
            starts = np.cumsum([0, *map(len, sets[at : stop - 1])])
            for i, (a, b) in enumerate(zip(self.a, self.b)):
                found[at:stop, i] = np.minimum.reduceat(joined * a + b, starts) >> np.uint64(32)
            at = stop
        return found
