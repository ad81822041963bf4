"""Hashes of many byte ranges at once.

The sum of ``code[byte] * BASE ** place`` over a range, moved back to place 0,
is a polynomial hash of the range. With running sums, each range costs two
look-ups, whatever its length.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 5
#: A code for each byte, and the same with A-Z counted as a-z.
CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
FOLDED_CODES = CODES.copy()
FOLDED_CODES[65:91] = CODES[97:123]


@lru_cache(2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, BASE, np.uint64)
    down = np.full(size, pow(BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads each value's bits over all 64."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Ranges:
    """Hashes of ranges of one byte array."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = CODES):
        size = max(1 << 18, 1 << int(len(data)).bit_length())
        up, self.down = _powers(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * up[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def marks(self, length: int, one_in: int) -> np.ndarray:
        """Places that the bytes from there on, ``length`` of them, choose by themselves: about one in ``one_in``."""
        count = max(0, len(self.sums) - length)
        h = (self.sums[length:] - self.sums[:count]) * self.down[:count]
        return np.flatnonzero(h < np.uint64(2**64 // one_in))
