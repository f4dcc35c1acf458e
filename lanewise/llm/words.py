"""Vectorised hashing of the words and word n-grams of many texts at once.

A word is a longest run of bytes other than space and 0x09-0x0D. The hash of a word
is a polynomial over its bytes modulo 2**64, taken as a difference of running sums,
so that a whole buffer costs a handful of numpy passes.
"""

from __future__ import annotations

import numpy as np

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
SEGMENT = 1 << 18
BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1

_bytes = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection that spreads every input bit over the 64 bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(length: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse; kept for segments, made anew for longer words."""
    if _powers and len(_powers[0]) > length:
        return _powers
    tables = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(max(length, 2 * SEGMENT) + 1, base, np.uint64)
        steps[0] = 1
        tables.append(np.multiply.accumulate(steps))
    if length <= 2 * SEGMENT:
        _powers[:] = tables
    return tables


def words_of(texts: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds): text i has the words hashes[bounds[i]:bounds[i + 1]].

    ``lower`` folds A-Z only.
    """
    return words_and_endings(texts, lower)[:2]


def words_and_endings(texts: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``words_of``, with the last two bytes of each word as one number."""
    data = b"\n".join(texts)
    data = np.frombuffer(data.lower() if lower else data, np.uint8)
    gap = np.ones(len(data) + 2, bool)
    gap[1:-1] = SPACE[data]
    turns = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = turns[::2], turns[1::2]
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + SEGMENT, "right")))
        first, last = starts[i], ends[j - 1]
        powers, inverse = _power_tables(int(last - first))
        sums = np.zeros(last - first + 1, np.uint64)
        np.cumsum(_bytes[data[first:last]] * powers[: last - first], out=sums[1:])
        hashes[i:j] = (sums[ends[i:j] - first] - sums[starts[i:j] - first]) * inverse[starts[i:j] - first]
        i = j
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    edges = np.concatenate([[0], np.cumsum(lengths)])
    endings = np.zeros(0, np.int64)
    if len(starts):
        endings = data[ends - 1].astype(np.int64) * 256 + np.where(ends - starts > 1, data[np.maximum(ends - 2, 0)], 0)
    return mix(hashes), np.searchsorted(starts, edges), endings


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words from each position on; empty if there are fewer than n."""
    count = max(0, len(words) - n + 1)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[k : k + count]
    return mix(total)
