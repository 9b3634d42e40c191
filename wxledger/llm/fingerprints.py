"""Document fingerprints by one-permutation MinHash.

Every run of five words is hashed once and falls into one of 512 bins by its
upper bits; a bin keeps its smallest hash.  An empty bin takes the value of the
first filled bin in a random order of its own (optimal densification), so that
short texts are compared without bias.  Only the four low bits of each bin are
stored: 256 bytes a document.  Unrelated bins agree in these bits once in 16
times, which `likeness` corrects for.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxledger.llm.text import hash_words, mix, shingles, slices, text_bytes

BINS = 512
BITS = 4
SHINGLE_WORDS = 5
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


@lru_cache(maxsize=1)
def _orders() -> tuple[np.ndarray, np.ndarray]:
    """For each bin a random order of all bins, and each bin's rank in that order."""
    noise = mix(np.arange(1, BINS * BINS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = noise.reshape(BINS, BINS).argsort(axis=1)
    return order, order.argsort(axis=1)


def _densify(bits: np.ndarray, filled: np.ndarray) -> None:
    """Give each empty bin the bits of the first filled bin in its own order."""
    order, rank = _orders()
    rows, cols = np.nonzero(~filled)
    for step in range(16):
        donors = order[cols, step]
        found = filled[rows, donors]
        bits[rows[found], cols[found]] = bits[rows[found], donors[found]]
        rows, cols = rows[~found], cols[~found]
        if not len(rows):
            return
    edges = np.flatnonzero(np.diff(rows, prepend=-1, append=-1))
    for low, high in zip(edges[:-1], edges[1:], strict=True):
        row, own = rows[low], cols[low:high]
        there = np.flatnonzero(filled[row])
        bits[row, own] = bits[row, there[rank[np.ix_(own, there)].argmin(axis=1)]]


def pack_fingerprints(texts: pa.Array, size: int = SHINGLE_WORDS) -> pa.Array:
    """Packed fingerprints of a column of texts; null and wordless texts share one fingerprint."""
    data, starts = text_bytes(texts)
    out = []
    for low, high in slices(starts):
        own = starts[low : high + 1]
        hashes, owner = shingles(hash_words(data[own[0] : own[-1]], own - own[0]), size)
        least = np.full((high - low) * BINS, _EMPTY)
        bins = (hashes >> np.uint64(64 - 9)).astype(np.int64)
        np.minimum.at(least, owner * BINS + bins, hashes & np.uint64((1 << 55) - 1))
        least = least.reshape(-1, BINS)
        least[(least == _EMPTY).all(axis=1), 0] = 0
        bits = (least & np.uint64(15)).astype(np.uint8)
        _densify(bits, least != _EMPTY)
        out.append(bits[:, 0::2] << 4 | bits[:, 1::2])
    packed = np.concatenate(out) if out else np.zeros((0, BINS // 2), np.uint8)
    return pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(BINS // 2), len(packed), [None, pa.py_buffer(packed.tobytes())]
    ).cast(pa.binary())


def agreement(left: pa.Array, right: pa.Array) -> pa.Array:
    """Estimated Jaccard similarity of two columns of packed fingerprints; null beside a null."""
    known = np.asarray(left.is_valid()) & np.asarray(right.is_valid())
    score = np.zeros(len(left))
    if known.any():
        mask = pa.array(known)
        a, b = (np.frombuffer(b"".join(x.filter(mask).to_pylist()), np.uint8).reshape(-1, BINS // 2) for x in (left, right))
        other = a ^ b
        same = ((other >> 4 == 0).sum(axis=1) + (other & 15 == 0).sum(axis=1)) / BINS
        chance = 1 / (1 << BITS)
        score[known] = np.clip((same - chance) / (1 - chance), 0, 1)
    return pa.array(score, mask=~known)


def fingerprint(text: Column) -> Column:
    """Packed fingerprint (binary, 256 bytes) of a text column.

    Equal texts have equal fingerprints.  Texts without words, empty and null
    texts all have the fingerprint of the empty set.
    """

    @F.arrow_udf("binary")
    def packed(column: pa.Array) -> pa.Array:
        return pack_fingerprints(column)

    return packed(text)


def likeness(left: Column, right: Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the word sets behind two fingerprints."""

    @F.arrow_udf("double")
    def compared(a: pa.Array, b: pa.Array) -> pa.Array:
        return agreement(a, b)

    return compared(left, right)


def with_fingerprints(documents: DataFrame, text: str = "text", to: str = "fingerprint") -> DataFrame:
    """The documents with a fingerprint column; a column of that name is replaced."""
    return documents.withColumn(to, fingerprint(F.col(text)))
