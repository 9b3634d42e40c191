"""Vectorised word hashing over whole Arrow columns of text.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  A column's bytes are hashed in slices of about
``SLICE_BYTES``, so memory stays bounded however long single batches are; a text
longer than that is a slice of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
WORD = r"[^\x20\x09-\x0D]+"

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the 64-bit range."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for 2**bits positions."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.ones(1, np.uint64)
        for k in range(bits):
            powers = np.concatenate([powers, powers * np.uint64(pow(base, 1 << k, 1 << 64))])
        out.append(powers)
    return out[0], out[1]


@dataclass
class Words:
    """Hashed words of consecutive texts, in order; ``first[i]:first[i + 1]`` are those of text i."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, and where each begins; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def slices(starts: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``limit`` bytes each."""
    at, n = 0, len(starts) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + limit, "right")) - 1)
        yield at, min(to, n)
        at = to


def hash_words(data: np.ndarray, starts: np.ndarray, lower: bool = False) -> Words:
    """64-bit hashes of the words of texts that lie one after the other in ``data``."""
    texts = len(starts) - 1
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(texts + 1, np.int64))
    inside = ~_SPACE[data]
    edges = starts[(starts > 0) & (starts < len(data))]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[edges - 1] = inside[edges - 1]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = _powers(max(20, int(len(data)).bit_length()))
    terms = (_LOWER[data] if lower else data).astype(np.uint64)
    terms += np.uint64(1)
    terms *= up[: len(data)]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(terms, out=total[1:])
    hashes = mix((total[end] - total[begin]) * down[begin])
    return Words(hashes, np.searchsorted(begin, starts).astype(np.int64))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and the text each belongs to.

    A text with fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    counts, n = words.counts, len(words.hashes)
    owner = np.repeat(np.arange(len(counts)), counts)
    if not n:
        return np.zeros(0, np.uint64), owner
    left = words.first[1:][owner] - np.arange(n)
    keep = (left >= size) | ((counts[owner] < size) & (left == counts[owner]))
    at = np.flatnonzero(keep)
    value = np.zeros(len(at), np.uint64)
    for k in range(size):
        here = at + k
        there = k < left[at]
        part = np.where(there, words.hashes[np.minimum(here, n - 1)], np.uint64(k + 1))
        value = value * np.uint64(_BASE) + part
    return mix(value), owner[at]
