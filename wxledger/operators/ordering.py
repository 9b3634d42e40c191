"""Distributed global ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxledger.sinks.tables import stage


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank_no") -> DataFrame:
    """Attach the 1-based position of each row in a total order, without one big task.

    Rows are range-partitioned and sorted on ``order``; each row records its
    partition and its increasing position inside it, and the result is
    written once to the shared checkpoint folder so a retry cannot reshuffle
    it.  Each partition's row count gives its offset (a table with one row
    per partition, so its broadcast is bounded by the partition count); a
    row's rank is its partition offset plus its position inside the partition.
    """
    sorted_rows = stage(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns({"_part": F.spark_partition_id(), "_mono": F.monotonically_increasing_id()}),
        "ranked",
    )
    sizes = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_offset", "_first")
    ranked = sorted_rows.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(rank_col, F.col("_offset") + (F.col("_mono") - F.col("_first")) + 1).drop(
        "_part", "_mono", "_offset", "_first"
    )
