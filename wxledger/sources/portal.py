"""Downloading monthly meter files into a folder, in parallel on executors."""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxledger.config import run_path
from wxledger.sinks.tables import stage
from wxledger.sources.tables import child_names, path_exists, rename_path

# Answers a month of a meter (id, first and last day) with the CSV file, or None if there is none.
Portal = Callable[[str, dt.date, dt.date], bytes | None]
_REQUEST = ["meter_id", "start_date", "end_date"]


def download_months(requests: DataFrame, folder: str, portal: Portal) -> DataFrame:
    """Keep each answer as ``<folder>/<meter_id>/<yyyyMMdd>.csv``; return the requests with ``landed``.

    ``requests`` holds meter_id, start_date and end_date, each month once.  Files
    land in order of their months once all requests have been answered, so a run
    that breaks off leaves no gap behind a later month.  A portal that raises an
    error fails the run before any file lands.  Files already there are kept.
    """
    spark = requests.sparkSession
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                one = batch.slice(i, 1)
                answer = portal(*(column[0].as_py() for column in one.columns))
                body = None if answer is None else answer.decode("utf-8-sig", errors="replace")
                yield pa.RecordBatch.from_arrays([*one.columns, pa.array([body], pa.string())], [*_REQUEST, "body"])

    spread = requests.select(*_REQUEST).repartition(spark.sparkContext.defaultParallelism, "meter_id", "start_date")
    answers = stage(spread.mapInArrow(ask, "meter_id string, start_date date, end_date date, body string"), "meter-answers")
    landed = F.col("body").isNotNull()
    numbered = answers.where(landed).withColumn("request", F.xxhash64("meter_id", "start_date"))
    written = run_path(spark, "meter-files")
    # The text writer ends each file with a line break of its own.
    numbered.select("request", F.regexp_replace("body", r"\n\z", "")).write.partitionBy("request").text(written)
    # Only names pass through here; the files are moved where they are.
    for row in numbered.select("request", "meter_id", "start_date").orderBy("start_date").toLocalIterator():
        target = f"{folder}/{row.meter_id}/{row.start_date:%Y%m%d}.csv"
        if not path_exists(spark, target):
            part = next(name for name in child_names(spark, f"{written}/request={row.request}") if name.startswith("part-"))
            rename_path(spark, f"{written}/request={row.request}/{part}", target)
    return answers.select(*_REQUEST, landed.alias("landed"))
