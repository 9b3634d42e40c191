"""Long-running loads: month-chunked backfill with recorded progress, replayed daily loads."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxledger.plans.weather import backfill_range, incremental_rows
from wxledger.schemas import HOURLY_COLUMNS, HOURLY_KEY, HOURLY_SCHEMA
from wxledger.sinks.tables import append_unique, write_replacing_partitions
from wxledger.sources.tables import path_exists


def month_starts(first: str | dt.date, last: str | dt.date) -> list[dt.date]:
    """First days of the months from ``first`` to ``last``, inclusive, oldest first."""
    d = dt.date.fromisoformat(str(first)).replace(day=1)
    end = dt.date.fromisoformat(str(last)).replace(day=1)
    out = []
    while d <= end:
        out.append(d)
        d = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out


def _month_end(month: dt.date) -> dt.date:
    return (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)


def recorded_chunks(spark, progress: str, selection: str) -> set[dt.date]:
    """Months already finished for a selection of stations (one row per month and selection)."""
    if not path_exists(spark, progress):
        return set()
    done = spark.read.parquet(progress).filter(F.col("selection") == selection)
    return {r[0] for r in done.select("month").distinct().collect()}


def backfill_in_month_chunks(
    raw: DataFrame,
    catalog: DataFrame,
    months: list[dt.date],
    target: str,
    progress: str,
    stations: list[str] | None = None,
) -> DataFrame:
    """Run the ad-hoc backfill one calendar month at a time, oldest first.

    Each chunk's rows are written as their own partition of ``target`` (a
    rerun of a chunk replaces it, so no month is written twice) and the
    month is then recorded in ``progress``.  A restarted run skips recorded
    months and continues with the next unfinished one.  Runs for other
    stations keep their own chunks and progress.  Returns this run's rows.
    """
    spark = raw.sparkSession
    selection = hashlib.sha256(",".join(sorted(stations)).encode()).hexdigest()[:16] if stations else "all"
    done = recorded_chunks(spark, progress, selection)
    for month in sorted(months):
        if month in done:
            continue
        rows = backfill_range(raw, catalog, month, _month_end(month), stations)
        rows = rows.withColumns({"selection": F.lit(selection), "chunk": F.lit(month)})
        write_replacing_partitions(rows, target, ["selection", "chunk"])
        finished = [(selection, month, dt.datetime.now())]
        finished = spark.createDataFrame(finished, "selection string, month date, finished_at timestamp")
        finished.write.mode("append").parquet(progress)
    keys = [T.StructField("selection", T.StringType()), T.StructField("chunk", T.DateType())]
    written = spark.read.schema(T.StructType(HOURLY_SCHEMA.fields + keys)).parquet(target)
    return written.filter(F.col("selection") == selection).select(*HOURLY_COLUMNS)


def replay_daily_loads(
    raw: DataFrame,
    catalog: DataFrame,
    facts: DataFrame,
    days: list[dt.date],
    target: str,
    cutoff: str = "T10:00:00",
    lookback_days: int = 1,
) -> DataFrame:
    """Replay the daily load for each run day in order.

    Run ``d`` sees raw reports whose time text is before ``d`` + ``cutoff``
    and the stored table plus every row earlier runs appended (read back from
    ``target``, where rows are partitioned by run day).  Returns the appended
    rows with their ``run_date``.
    """
    spark = raw.sparkSession
    base = facts.select(*HOURLY_COLUMNS)
    schema = T.StructType(HOURLY_SCHEMA.fields + [T.StructField("run_date", T.DateType())])
    for day in sorted(days):
        current = base
        if path_exists(spark, target):
            current = base.unionByName(spark.read.schema(schema).parquet(target).select(*HOURLY_COLUMNS))
        seen = raw.filter(F.col("DATE") < f"{day.isoformat()}{cutoff}")
        batch = incremental_rows(seen, catalog, current, day, lookback_days).withColumn("run_date", F.lit(day))
        append_unique(batch, current, target, HOURLY_KEY, mode="skip", partition_by=["run_date"])
    return spark.read.schema(schema).parquet(target).select(*HOURLY_COLUMNS, "run_date")
