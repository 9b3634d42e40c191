"""Contiguous shards of near-equal size in bytes, from a global prefix sum.

Documents are dealt into ranges of their id.  Each range's total gives its place
in the whole, a running sum inside the range gives each document's place, and
the line of bytes is cut at equal targets.  Only one row per range is ever
gathered, and only ids, sizes and checksums move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxledger.llm.staging import staged
from wxledger.sources.tables import read_table

SHARDS = 24
ROW_BYTES = 8


def shard_by_bytes(
    documents: DataFrame, shards: int = SHARDS, row_bytes: int = ROW_BYTES, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot (place in the shard, from 0) of every document.

    A document's size is its text's UTF-8 bytes plus ``row_bytes``; a null text
    has no bytes and the checksum of an empty one.  It goes to the shard in
    which its middle byte falls, so shards differ from the target by no more
    than a document.  Null ids come first; rows with equal ids follow their
    checksums.  Other columns play no part, and an empty table gives no rows.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    ranges = staged(
        documents.select(
            F.col(doc_id).alias("doc_id"),
            (F.octet_length(body) + F.lit(row_bytes)).cast("long").alias("size"),
            F.crc32(body.cast("binary")).alias("text_crc32"),
        )
        .repartitionByRange("doc_id", "text_crc32")
        .withColumn("part", F.spark_partition_id()),
        "shard-ranges",
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("part").agg(F.sum("size").alias("part_size"), F.count("*").alias("part_rows"))
    offsets = totals.select(
        "part",
        F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("part_rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("part_size").over(Window.partitionBy()).alias("all_bytes"),
    )
    inside = Window.partitionBy("part").orderBy("doc_id", "text_crc32")
    middle = F.col("bytes_before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    # One row per range of the repartitioning: as many as there are shuffle partitions.
    placed = ranges.join(F.broadcast(offsets), "part").select(
        "doc_id",
        "size",
        "text_crc32",
        F.least(F.lit(shards - 1), F.floor(middle * shards / F.col("all_bytes"))).cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(inside)).alias("place"),
    )
    starts = placed.groupBy("shard").agg(F.min("place").alias("start"))
    return placed.join(F.broadcast(starts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("start")).cast("long").alias("slot")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    return shard_by_bytes(read_table(spark, folder, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
