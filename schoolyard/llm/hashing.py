"""Polynomial hashes of all substrings of a byte string, modulo 2**64, in numpy."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SubstringHasher:
    """Powers are kept from one text to the next."""

    def __init__(self) -> None:
        self.up, self.down = _powers(BASE, 1 << 16), _powers(INVERSE, 1 << 16)

    def read(self, raw: np.ndarray) -> None:
        if len(raw) >= len(self.up):
            self.up, self.down = _powers(BASE, 2 * len(raw)), _powers(INVERSE, 2 * len(raw))
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(raw * self.up[: len(raw)])))

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def all_of(self, length: int) -> np.ndarray:
        """The hash of every substring of one length, in order."""
        n = max(len(self.sums) - length, 0)
        return mix((self.sums[length:] - self.sums[:n]) * self.down[:n])
