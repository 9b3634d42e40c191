"""Selecting raw reports and stacking report batches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxledger.functions.times import hour_on_day, report_day, time_on_day
from wxledger.schemas import HOURLY_REPORT_TYPES


def filter_report_types(raw: DataFrame, types: list[str] | None = None, column: str = "REPORT_TYPE") -> DataFrame:
    """Keep rows whose report type is exactly one of ``types``.

    The comparison is exact: case and surrounding blanks count, nulls and
    daily or monthly summaries are dropped.  The filter reaches the Parquet
    scan as a pushed ``In`` predicate.
    """
    return raw.filter(F.col(column).isin(types or HOURLY_REPORT_TYPES))


def hourly_reports(raw: DataFrame, date_column: str = "DATE") -> DataFrame:
    """Hourly report rows with a valid time, with parsed ``ts`` and rounded ``hr``.

    ``ts`` is the exact naive report time and ``hr`` the nearest hour (halves
    to the even hour).  Spark resolves column names without regard to case,
    so the rounded hour must not be called ``date`` while raw ``DATE`` exists.
    """
    # The day is parsed once and both times are derived from it.
    rows = filter_report_types(raw).withColumn("_day", report_day(date_column)).filter(F.col("_day").isNotNull())
    return rows.withColumns(
        {
            "ts": time_on_day("_day", date_column),
            "hr": hour_on_day("_day", date_column),
        }
    ).drop("_day")


def union_batches(batches: list[DataFrame]) -> DataFrame:
    """Stack report batches by column name; a column a batch lacks is null."""
    if not batches:
        raise ValueError("no batches to stack")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)
