"""Keeping one report per group and holding back unfinished days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxledger.functions.measures import whole_number
from wxledger.sinks.tables import range_partitions

# Bytes of stored reports whose rows one task sorts; unpacked they take some twenty times as much.
REPORT_BYTES = 8 * 1024 * 1024


def keep_best(df: DataFrame, keys: list[str], order: list[Column], source: DataFrame | None = None) -> DataFrame:
    """Keep the whole greatest row per key group under ``order``.

    ``order`` lists descending sort expressions; the first row wins.  Rows are
    dealt out by key before any sort: a task that reads a large piece of a file
    would otherwise hold all of it, unpacked, to sort it first.  Keys are hashed
    together, so a station with many reports spreads over many tasks.  ``source``
    is the table that the rows come from: the larger it is, the more tasks share them.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    tasks = range_partitions(source, REPORT_BYTES) if source is not None else 0
    more = tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.repartition(tasks, *keys) if more else df.repartition(*keys)
    return dealt.withColumn("_best", F.row_number().over(w)).filter(F.col("_best") == 1).drop("_best")


def text_source_order(source: str = "SOURCE", file_col: str = "fetch_id", line_col: str = "seq") -> list[Column]:
    """Greatest source code compared as text (null lowest), then latest file and line."""
    return [F.col(source).desc_nulls_last(), F.col(file_col).desc(), F.col(line_col).desc()]


def numeric_source_order(source: str = "SOURCE", file_col: str = "fetch_id", line_col: str = "seq") -> list[Column]:
    """Greatest source code read as a whole number (text and null lowest), then latest file and line."""
    return [
        whole_number(source).desc_nulls_last(),
        F.col(file_col).desc(),
        F.col(line_col).desc(),
    ]


def last_day_per_station(df: DataFrame, station: str = "station", date: str = "date") -> DataFrame:
    """Calendar day of each station's latest time: one row per station."""
    return df.groupBy(station).agg(F.to_date(F.max(date)).alias("last_day"))


def trim_last_day(
    df: DataFrame,
    station: str = "station",
    date: str = "date",
    last_days: DataFrame | None = None,
) -> DataFrame:
    """Drop every row on the calendar day of its station's latest time.

    The last day may be unfinished, so it is held back even when complete; a
    station with one day of data vanishes.  The per-station last days are a
    partial aggregate (one row per station), joined back by broadcast when
    their count is proven small, so the hot station is never gathered into
    one task.  ``last_days`` may be computed from cheaper input with the same
    station maxima, such as the rows before deduplication.
    """
    if last_days is None:
        last_days = last_day_per_station(df, station, date)
    last_days = last_days.select(F.col(station), F.col("last_day").alias("_last_day"))
    return df.join(last_days, station, "inner").filter(F.to_date(date) < F.col("_last_day")).drop("_last_day")
