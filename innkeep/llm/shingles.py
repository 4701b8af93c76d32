"""Hashes of words and of runs of words."""

from __future__ import annotations

import numpy as np
import xxhash

_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 2**64)
_POWERS: dict[int, np.ndarray] = {}


def words(text: str) -> list[bytes]:
    """Stretches of a text between spaces, tabs and line breaks, unchanged."""
    return text.encode("utf-8", "surrogatepass").split()


def word_hashes(found: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """The first n powers of an odd number modulo 2**64, kept for the next call."""
    known = _POWERS.get(base, np.ones(1, np.uint64))
    if len(known) < n:
        factors = np.full(2 * n, base, np.uint64)
        factors[0] = 1
        known = _POWERS[base] = np.cumprod(factors)
    return known[:n]


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of so many consecutive words, by differences of one running sum."""
    n = len(hashes) - size + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(_ODD, len(hashes)), out=total[1:])
    return mixed((total[size:] - total[:-size]) * powers(_INVERSE, n))


def shingle_set(text: str, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text is one run."""
    hashes = word_hashes(words(text))
    return np.unique(runs(hashes, min(size, len(hashes)))) if len(hashes) else hashes
