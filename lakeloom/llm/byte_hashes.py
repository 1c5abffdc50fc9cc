"""Polynomial hashes of any span of a byte buffer, from one running sum.

The hash of a span depends on its bytes alone, not on where it stands, in which
buffer, or on which executor. All arithmetic is modulo 2**64.
"""

from __future__ import annotations

from functools import cache

import numpy as np

#: Longest buffer that can be hashed at once.
LIMIT = (1 << 22) + (1 << 16)
BASE = np.uint64(0x9E6C63D0876A9A47)
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_SHIFT = np.uint64(32)


@cache
def _powers() -> np.ndarray:
    powers = np.full(LIMIT + 1, BASE, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


@cache
def _byte_values() -> np.ndarray:
    """A fixed random number for each byte value."""
    return np.random.default_rng(20).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread entropy over all bits."""
    values = values ^ (values >> _SHIFT)
    values *= _MIX
    values ^= values >> _SHIFT
    return values


class SpanHashes:
    """Hashes of the spans of one buffer of at most ``LIMIT`` bytes."""

    def __init__(self, data: np.ndarray):
        if len(data) > LIMIT:
            raise ValueError(f"a buffer holds at most {LIMIT} bytes")
        self.size = len(data)
        self.sums = np.zeros(self.size + 1, np.uint64)
        terms = _byte_values()[data]
        terms *= _powers()[: self.size]
        np.cumsum(terms, out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of ``data[start:end]`` for each pair."""
        values = self.sums[ends] - self.sums[starts]
        values *= _powers()[LIMIT - starts]
        values ^= (ends - starts).astype(np.uint64)
        return mixed(values)

    def windows(self, width: int) -> np.ndarray:
        """Hashes of every run of ``width`` bytes, by first byte."""
        count = self.size - width + 1
        if count <= 0:
            return np.zeros(0, np.uint64)
        values = self.sums[width:] - self.sums[:count]
        values *= _powers()[LIMIT - count + 1 : LIMIT + 1][::-1]
        values ^= np.uint64(width)
        return mixed(values)
