"""Language identification by nearest centroid.

A text is the TF-IDF vector of its hashed letter trigrams, of length one.  Each
language has several centroids, found by spherical k-means over a bounded sample
of its own labelled texts; document frequencies are counted over all of them.  A text
takes the language of the most similar centroid by cosine, and is marked as
rejected when even that one is further away than nearly all labelled texts of
the language are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxledger.llm.staging import staged
from wxledger.llm.text import mix, text_bytes
from wxledger.llm.text import slices as byte_slices
from wxledger.sources.tables import read_table

BUCKETS = 2048
CENTROIDS = 4
FIT_ROWS = 8000
TEXTS_AT_ONCE = 500
REJECTED_SHARE = 0.001
UNKNOWN = "und"


def slices(starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts bounded in bytes and, as each text takes BUCKETS counters, in number."""
    for low, high in byte_slices(starts):
        yield from ((at, min(at + TEXTS_AT_ONCE, high)) for at in range(low, high, TEXTS_AT_ONCE))


def _trigrams(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Counts of hashed byte trigrams for each text; everything but letters counts as one blank."""
    letter = ((data | 32) >= 97) & ((data | 32) <= 122) | (data >= 128)
    code = np.where(letter, np.where(data < 128, data | 32, data), 32).astype(np.uint64)
    texts = len(starts) - 1
    if len(code) < 3:
        return np.zeros((texts, BUCKETS), np.float32)
    grams = code[:-2] | code[1:-1] << np.uint64(8) | code[2:] << np.uint64(16)
    owner = np.repeat(np.arange(texts), np.diff(starts))[:-2]
    inside = np.arange(len(grams)) + 2 < starts[1:][owner]
    bucket = mix(grams) & np.uint64(BUCKETS - 1)
    counts = np.bincount((owner * BUCKETS + bucket.astype(np.int64))[inside], minlength=texts * BUCKETS)
    return counts.reshape(texts, BUCKETS).astype(np.float32)


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counts) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    """Centroids by row, the language of each, and the least similarity each language accepts."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    accepted: dict[str, float]

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Nearest language, its cosine, and whether it is too far, for each text."""
        data, starts = text_bytes(texts)
        best, score = [], []
        for low, high in slices(starts):
            own = starts[low : high + 1]
            cosine = _vectors(_trigrams(data[own[0] : own[-1]], own - own[0]), self.idf) @ self.centroids.T
            best.append(cosine.argmax(axis=1))
            score.append(cosine.max(axis=1))
        at = np.concatenate(best) if best else np.zeros(0, int)
        value = np.clip(np.concatenate(score), 0, 1) if score else np.zeros(0)
        names = [self.languages[i] for i in at]
        return names, value.astype(float), value < np.array([self.accepted[x] for x in names] or [0.0])[: len(value)]


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each trigram bucket occurs, and the number of texts, over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            data, starts = text_bytes(batch.column(0))
            for low, high in slices(starts):
                own = starts[low : high + 1]
                seen += (_trigrams(data[own[0] : own[-1]], own - own[0]) > 0).sum(axis=0)
            rows += len(batch)
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array([*found, -1], pa.int32()), pa.array([*seen[found], rows])], ["bucket", "n"])

    totals = texts.mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n")).collect()  # BUCKETS + 1 rows
    found = dict(map(tuple, totals))
    return np.array([found.get(i, 0) for i in range(BUCKETS)], float), found.get(-1, 0)


def _cluster(vectors: np.ndarray, k: int) -> np.ndarray:
    """Spherical k-means, begun from vectors far from one another."""
    centres = vectors[:1]
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(axis=1).argmin()]])
    for _ in range(10):
        near = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[near == i].sum(axis=0) if (near == i).any() else centres[i] for i in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id", fit_rows: int = FIT_ROWS) -> LanguageModel:
    """Fit centroids on about ``fit_rows`` labelled texts of each language, or all it has, chosen by a hash.

    However rare a language is, it gets centroids.  Repeated rows count once.  Rows without a text or a language are left out; document frequencies cover all the
    others.  Without any labelled text the model knows no language.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(doc_id).alias("id")).dropna(subset=["text", "lang"])
    seen, total = document_frequencies(rows.select("text"))
    if not total:
        return LanguageModel(np.zeros(BUCKETS, np.float32), np.zeros((0, BUCKETS), np.float32), [], {})
    idf = np.log((1 + total) / (1 + seen)).astype(np.float32) + 1
    rows = rows.select("text", "lang", F.xxhash64("id", "text").alias("key"))
    # One row per language; Spark broadcasts it only when its measured size allows.
    sizes = staged(rows.select("lang", "key").distinct().groupBy("lang").agg(F.count("*").alias("texts")), "language-sizes")
    chosen = F.pmod("key", F.lit(1 << 30)) < F.lit(float(fit_rows)) / F.col("texts") * (1 << 30)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_bytes(batch.column("text"))
            for low, high in slices(starts):
                own = starts[low : high + 1]
                found = _vectors(_trigrams(data[own[0] : own[-1]], own - own[0]), idf).astype(np.float16)
                packed = pa.array([x.tobytes() for x in found], pa.binary())
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(low, high - low) for c in ("lang", "key")), packed], ["lang", "key", "vector"])

    def centres(table: pa.Table) -> pa.Table:
        own = np.frombuffer(b"".join(sorted(table["vector"].to_pylist())), np.float16).reshape(-1, BUCKETS).astype(np.float32)
        found = _cluster(own, CENTROIDS)
        least = float(np.quantile((own @ found.T).max(axis=1), REJECTED_SHARE))
        return pa.table([table["lang"][:1], pa.array([found.astype(np.float32).tobytes()], pa.binary()), pa.array([least])], ["lang", "centroids", "accepted"])

    sample = rows.join(sizes, "lang").where(chosen).select("text", "lang", "key").mapInArrow(vectors, "lang string, key bigint, vector binary")
    fitted = sample.distinct().groupBy("lang").applyInArrow(centres, "lang string, centroids binary, accepted double")
    centroids, languages, accepted = [], [], {}
    for name, packed, least in sorted(map(tuple, fitted.collect())):  # one row per language
        centroids.append(np.frombuffer(packed, np.float32).reshape(-1, BUCKETS))
        languages += [name] * len(centroids[-1])
        accepted[name] = least
    return LanguageModel(idf, np.vstack(centroids), languages, accepted)


def identify(text: Column, model: LanguageModel) -> Column:
    """Struct of lang, score (cosine, 0 to 1) and rejected (too far from every centroid).

    A null text, one without letters, and any text where the model knows no
    language, is ``und`` with score 0 and rejected.
    """

    @F.arrow_udf("lang string, score double, rejected boolean")
    def nearest(column: pa.Array) -> pa.Array:
        names, score, rejected = model.predict(column)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score), pa.array(rejected)], ["lang", "score", "rejected"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    if not model.languages:
        return unknown
    return F.when(F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False)), nearest(text)).otherwise(unknown)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_languages(documents.where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected"
    )
