"""Connected components of large graphs by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxledger.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """doc_id and component (smallest id within reach) of every document in ``links`` (a, b).

    Alternately hangs each node's larger neighbours and then its smaller ones
    below the smallest of them, which halves distances until every component is
    a star.  Nodes with very many links are aggregated before they are shuffled.
    Repeated links and links of a node with itself do no harm.
    """
    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    before = None
    while True:
        # Larger neighbours go below the smallest neighbour.
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        hung = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        hung = hung.distinct()
        # Smaller neighbours, and the node itself, go below the smallest of them.
        least = hung.groupBy("a").agg(F.min("b").alias("least"))
        moved = hung.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
        stars = staged(moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "components")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    tops = stars.select(F.col("b").alias("doc_id"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("doc_id"), F.col("b").alias("component")).unionByName(tops)
