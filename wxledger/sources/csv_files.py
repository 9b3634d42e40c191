"""Landed CSV files read as text rows with their file and record number.

Spark's CSV reader parses the records, so quoted fields may hold commas, doubled
quotes and line breaks.  It gives a file's records in order to one task, which
numbers them and pairs their fields with the names in the file's own first
record; records stream through, so no file is held whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def decoded_path(path: str) -> Column:
    """A file's path as it is named on disk; Spark's file metadata escapes blanks and other characters."""
    return F.url_decode(F.replace(F.col(path), F.lit("+"), F.lit("%2B")))


def _records(
    spark: SparkSession, paths: str | list[str], columns: list[str], glob: str, width: int, exact: bool
) -> DataFrame:
    """path, seq (1 is the first record after the header) and ``columns`` by name, all as text."""

    def by_name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, seen, places = None, 0, {}
        for batch in batches:
            runs = batch.column(0).dictionary_encode()
            of = runs.indices.to_pylist()
            cuts = [0, *(i for i in range(1, len(of)) if of[i] != of[i - 1]), len(of)] if of else []
            for low, high in zip(cuts, cuts[1:]):
                part = batch.slice(low, high - low)
                if part.column(0)[0].as_py() != path:
                    path, seen = part.column(0)[0].as_py(), 0
                    names = [(c[0].as_py() or "").lstrip("\ufeff").strip() for c in part.columns[1:]]
                    places = {name: i for i, name in enumerate(names, start=1) if name}
                    if exact and set(places) != set(columns):
                        raise ValueError(f"unexpected header in {path}")
                    part = part.slice(1)
                nothing = pa.nulls(len(part), pa.string())
                fields = [part.column(places[c]) if c in places else nothing for c in columns]
                numbers = pa.array(range(seen + 1, seen + 1 + len(part)), pa.int64())
                seen += len(part)
                yield pa.RecordBatch.from_arrays([part.column(0), numbers, *fields], ["path", "seq", *columns])

    files = (
        spark.read.schema(", ".join(f"f{i} STRING" for i in range(width)))
        .options(recursiveFileLookup=True, pathGlobFilter=glob, multiLine=True, escape='"')
        .csv(paths)
        .select(decoded_path("_metadata.file_path").alias("path"), *[f"f{i}" for i in range(width)])
    )
    texts = ", ".join(f"`{c}` STRING" for c in columns)
    found = files.mapInArrow(by_name, f"path STRING, seq BIGINT, {texts}")
    return found.select("path", "seq", *[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in columns])


def read_csv_with_header(
    spark: SparkSession, paths: str | list[str], columns: list[str], glob: str = "*.csv"
) -> DataFrame:
    """Read CSV files whose header holds exactly ``columns``, in any order.

    Returns ``path``, ``seq`` (1-based record number after the header) and every
    column as text; empty fields read as null and blank lines are no records.  A
    file with another header fails the read, naming the file.
    """
    # One field more than wanted shows a header that is too wide.
    return _records(spark, paths, columns, glob, len(columns) + 1, exact=True)


def read_csv_by_header(
    spark: SparkSession, paths: str | list[str], columns: list[str], glob: str = "*.csv"
) -> DataFrame:
    """Read CSV files whose headers differ in order, content or width, columns matched by name.

    A column a file lacks is null, and empty fields read as null.  Returns
    ``path``, ``line_no`` (the record's number; the header is 1) and the columns.
    """
    # Headers are among the lines that hold a wanted name; no header is wider than the widest of those.
    lines = spark.read.options(recursiveFileLookup=True, pathGlobFilter=glob).text(paths)
    named = reduce(lambda a, b: a | b, [F.col("value").contains(c) for c in columns])
    commas = lines.where(named).agg(F.max(F.regexp_count("value", F.lit(",")))).first()[0]
    rows = _records(spark, paths, columns, glob, (commas or 0) + 1, exact=False)
    return rows.select("path", (F.col("seq") + 1).alias("line_no"), *columns)
