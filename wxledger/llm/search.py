"""Exact top-k search by inner product with a three-phase uniform threshold.

A vector's score is the sum of the partial scores of its slices.  First each
block of vectors gives the best partial scores of every slice, whose full scores
set a safe cutoff for each query: its k-th best score so far.  A vector that
reaches the cutoff reaches an equal share of it in some slice, so the second
phase collects only those, drops the ones whose upper bound stays below, and
the third works out the rest exactly.  Queries meet vectors in blocks of bounded
size; no task ever holds all of either.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxledger.llm.staging import staged
from wxledger.sources.tables import read_table

SLICES = 4
VECTOR_BLOCK = 8192
QUERY_BLOCK = 4096
QUERIES_AT_ONCE = 128
_FOUND = "query_id bigint, vec_id bigint, score bigint"


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.asarray(column.combine_chunks().flatten(), float).reshape(len(column), -1)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, -k)[-k]
        at = np.flatnonzero(scores >= least)
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def _search_block(vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The best k vectors of a block for each query, among those that its cutoff lets through."""
    found: list[tuple[int, int, int]] = []
    if len(vectors) and len(queries):
        ids, keys = vectors["vec_id"].to_numpy(), queries["query_id"].to_numpy()
        rows, wanted = _matrix(vectors["vector"]), _matrix(queries["vector"])
        cutoffs = queries["cutoff"].to_numpy(zero_copy_only=False).astype(float) if "cutoff" in queries.column_names else None
        parts = np.array_split(np.arange(rows.shape[1]), min(SLICES, rows.shape[1]))
        for low in range(0, len(keys), QUERIES_AT_ONCE):
            some = wanted[low : low + QUERIES_AT_ONCE]
            partial = np.stack([some[:, p] @ rows[:, p].T for p in parts])
            for i, key in enumerate(keys[low : low + QUERIES_AT_ONCE]):
                own = partial[:, i]
                if cutoffs is None or np.isnan(cutoffs[low + i]):
                    # One more than k, as the query's own row does not count.
                    at = np.unique(np.concatenate([_best(x, ids, k + 1) for x in own])) if cutoffs is None else np.arange(len(ids))
                else:
                    share = cutoffs[low + i] / len(parts)
                    known = own >= share
                    at = np.flatnonzero(known.any(axis=0))
                    bound = np.where(known[:, at], own[:, at], share).sum(axis=0)
                    at = at[bound >= cutoffs[low + i] - 1e-6]
                at = at[ids[at] != key]
                total = own[:, at].sum(axis=0)
                for j in _best(total, ids[at], k):
                    found.append((key, ids[at[j]], int(total[j])))
    columns = list(zip(*found, strict=True)) or [()] * 3
    return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])


def _every(n: int) -> Column:
    """One row for each number below n."""
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))


def _ranked(found: DataFrame) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k best vectors for each query.

    ``vectors`` has vec_id and vector (numbers of equal length), ``queries`` has
    query_id and vector.  Ties go to the smaller vec_id, a query's own row is
    left out, and a query with fewer candidates gets all of them.  Scores are
    exact while they stay below 2**53.  Either table empty gives no rows.  Vectors
    and queries of another length than most vectors have take no part.
    """
    usual = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if usual is not None:
        vectors, queries = (frame.where(F.size("vector") == usual["size"]) for frame in (vectors, queries))
    slots = max(1, ceil(vectors.count() / VECTOR_BLOCK))
    blocks = max(1, ceil(queries.count() / QUERY_BLOCK))
    slot, block = F.pmod(F.xxhash64("vec_id"), F.lit(slots)), F.pmod(F.xxhash64("query_id"), F.lit(blocks))
    spread = vectors.withColumn("slot", slot).withColumn("block", _every(blocks)).groupBy("slot", "block")

    def phase(asked: DataFrame) -> DataFrame:
        asked = staged(asked, "search-queries").withColumn("block", block).withColumn("slot", _every(slots)).groupBy("slot", "block")
        return spread.cogroup(asked).applyInArrow(lambda v, q: _search_block(v, q, k), _FOUND)

    cutoffs = _ranked(phase(queries)).where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("cutoff"))
    return _ranked(phase(queries.join(cutoffs, "query_id", "left"))).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = staged(
        read_table(spark, folder, "embeddings").where(F.col("embedding").isNotNull() & sound).select("vec_id", scaled.alias("vector")),
        "search-vectors",
    )
    return top_k(vectors, vectors.where("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id"))
