"""Vectorised hashes over UTF-8 bytes: words, shingles and fixed-length byte strings.

A polynomial hash of any slice comes from one running sum over the buffer, modulo 2**64;
the result goes through a 64-bit finaliser so that its bits can be used apart.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True


def finalise(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits; one to one."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        out.append(np.cumprod(powers, dtype=np.uint64))
    return out[0], out[1]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(1 << max(16, (size + 1).bit_length()))


def running(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums of a byte buffer, one longer than it."""
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data))[0][:len(data)], out=sums[1:])
    return sums


def slices(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each slice ``[start, end)``: equal bytes, equal hash, wherever they lie."""
    return finalise((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words: runs of anything but ASCII white space."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_WHITE[data]
    change = np.diff(inside)
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1)


def shingles(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; of the whole sequence if shorter."""
    data = np.frombuffer(text, np.uint8)
    starts, ends = word_bounds(data)
    if not len(starts):
        return np.empty(0, np.uint64)
    words = slices(running(data), starts, ends)
    length = min(size, len(words))
    mixed = np.zeros(len(words) - length + 1, np.uint64)
    for i in range(length):
        mixed *= np.uint64(0xA0761D6478BD642F)
        mixed += words[i:len(words) - length + 1 + i]
    hashes = np.sort(finalise(mixed))
    return hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))]
