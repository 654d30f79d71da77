"""Vectorised hashes of the words and word shingles of many texts at once.

Words are runs of bytes other than space and ``\\t`` to ``\\r``, with A-Z in
lower case. A word's hash is a polynomial over its bytes modulo 2**64, taken
from a running sum, so a whole slice of texts is hashed without a loop over words.
"""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        tables = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers = tuple(tables)
    return _powers


def words(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the index of each text's first word (one more at the end)."""
    n = len(raw)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    powers, inverse = _power_tables(n + 1)
    inside = ~_SPACE[raw]
    first = np.empty(n + 1, bool)
    first[0], first[n] = True, True
    np.logical_not(inside[:-1], out=first[1:n])
    first[offsets[offsets < n]] = True
    starts = np.flatnonzero(inside & first[:n])
    after = np.empty(n, bool)
    after[-1] = True
    np.logical_not(inside[1:], out=after[:-1])
    edges = offsets[1:-1]
    after[edges[(edges > 0) & (edges <= n)] - 1] = True
    ends = np.flatnonzero(inside & after) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE[raw] * powers[:n], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts]), np.searchsorted(starts, offsets)


def shingles(word: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, repeats included, and each text's first.

    A text of fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    factors = [np.uint64(pow(0xC2B2AE3D27D4EB4F, k + 1, 2**64)) for k in range(size)]
    count = np.diff(at)
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    out = np.zeros(first[-1], np.uint64)
    # Each shingle's first word: text by text, one after the other.
    head = np.arange(first[-1]) + np.repeat(at[:-1] - first[:-1], runs)
    length = np.repeat(np.minimum(count, size), runs)
    for k, factor in enumerate(factors):
        has = length > k
        out[has] += word[head[has] + k] * factor
    return mixed(out + length.astype(np.uint64)), first
