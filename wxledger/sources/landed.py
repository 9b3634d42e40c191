"""Listing the files landed in meter download folders."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def relative_path(path: Column | str, root: str) -> Column:
    """``path`` with the folder ``root`` (and one slash) taken off its front."""
    path = F.col(path) if isinstance(path, str) else path
    root = root.rstrip("/")
    if root.startswith("file:"):
        root = root[len("file:") :]
    return F.regexp_replace(path, "^(file:)?" + re.escape(root) + "/", "")


def list_landed_files(spark: SparkSession, folder: str, relative_to: str | None = None) -> DataFrame:
    """One row per file below ``folder``: path, meter_id, file_name, n_bytes, modified.

    Files are laid out as ``<folder>/<meter_id>/<file_name>``.  Only file
    metadata is read (the content column is never selected), so listing is
    cheap however large the files are.  An empty folder gives no rows.  With
    ``relative_to`` paths are recorded relative to that folder.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(folder)
        .select("path", "length", "modificationTime")
    )
    parts = F.split(F.col("path"), "/")
    path = F.col("path") if relative_to is None else relative_path("path", relative_to)
    return files.select(
        path.alias("path"),
        F.element_at(parts, -2).alias("meter_id"),
        F.element_at(parts, -1).alias("file_name"),
        F.col("length").alias("n_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified"),
    )
