"""Tables written once to the shared folder, so that later steps never repeat or re-draw them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wxledger.config import run_path


def unused(frame: DataFrame, name: str) -> str:
    """A column name that the frame doesn't have, beginning with ``name``."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def staged(frame: DataFrame, name: str, rows_at_once: int | None = None) -> DataFrame:
    """Write the rows below ``spark.checkpoint.dir`` and read them back.

    Cuts the lineage, survives lost executors and keeps choices that depend on
    partitioning (such as partition numbers) as they were when written.  A task
    holds thousands of rows when it writes or reads them; ``rows_at_once`` sets a
    lower number for rows of some megabytes.
    """
    path = run_path(frame.sparkSession, name)
    options = {"parquet.block.row.count.limit": rows_at_once} if rows_at_once else {}
    frame.write.options(**options).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
