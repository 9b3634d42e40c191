"""Table writers: typed creation, appends by name, partition replacement, publishing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from wxledger.sinks.tables import (
    KeyConflictError,
    append_by_name,
    append_unique,
    compact_table,
    ensure_table,
    write_month_partitions,
    write_run_report,
    write_unique_table,
)

D = dt.date


def test_ensure_table_and_append_by_name(spark, scratch):
    location = f"{scratch}/t"
    table = ensure_table(spark, location, "a string, b bigint")
    assert table.count() == 0 and table.columns == ["a", "b"]
    append_by_name(spark.createDataFrame([(1, "x")], "b bigint, a string"), location, ["a", "b"])
    ensure_table(spark, location, "a string, b bigint")
    assert [tuple(r) for r in spark.read.parquet(location).collect()] == [("x", 1)]


def test_month_partitions_replace_only_months_written(spark, scratch):
    target = f"{scratch}/m"
    rows = [(D(2023, 1, 1), 1), (D(2023, 2, 1), 2)]
    write_month_partitions(spark.createDataFrame(rows, "month date, v int"), target)
    write_month_partitions(spark.createDataFrame([(D(2023, 2, 1), 9)], "month date, v int"), target)
    got = sorted((r.month, r.v) for r in spark.read.parquet(target).collect())
    assert got == [(D(2023, 1, 1), 1), (D(2023, 2, 1), 9)]


def test_run_report_replaces_its_run_date(spark, scratch):
    target = f"{scratch}/reports"
    schema = "run_date date, station string, n int"
    write_run_report(spark.createDataFrame([(D(2024, 3, 14), "a", 1), (D(2024, 3, 15), "a", 2)], schema), target)
    got = write_run_report(spark.createDataFrame([(D(2024, 3, 15), "b", 3)], schema), target)
    assert sorted((r.run_date, r.station) for r in got.collect()) == [(D(2024, 3, 14), "a"), (D(2024, 3, 15), "b")]


def test_run_report_of_an_empty_run_clears_its_day(spark, scratch):
    schema = "run_date date, station string, n int"
    first = write_run_report(spark.createDataFrame([], schema), f"{scratch}/r", "2024-03-15")
    assert first.count() == 0 and first.columns == ["run_date", "station", "n"]
    write_run_report(spark.createDataFrame([(D(2024, 3, 15), "a", 2)], schema), f"{scratch}/r", "2024-03-15")
    assert write_run_report(spark.createDataFrame([], schema), f"{scratch}/r", "2024-03-15").count() == 0


def test_empty_table_can_be_compacted(spark, scratch):
    empty = spark.createDataFrame([], "station string, date timestamp_ntz")
    assert compact_table(empty, f"{scratch}/c", ["station", "date"]).count() == 0


@pytest.mark.parametrize("zone", ["UTC", "America/Chicago", "Asia/Kolkata"])
def test_unique_append_is_the_same_in_every_time_zone(spark, scratch, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        hours = spark.range(24).selectExpr("'s' AS station", "timestamp_ntz'2024-03-10 00:00:00' + make_dt_interval(0, id) AS date")
        for partition_by in (None, ["month"]):
            rows = hours.withColumn("month", F.trunc("date", "month")) if partition_by else hours
            target = f"{scratch}/{'months' if partition_by else 'flat'}"
            rows.write.parquet(target)
            stored = spark.read.parquet(target)
            assert append_unique(rows, stored, target, ["station", "date"], mode="skip", partition_by=None).count() == 0
            with pytest.raises(KeyConflictError, match="station s"):
                append_unique(rows, stored, target, ["station", "date"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_unique_table_publishes_or_refuses(spark, scratch):
    rows = spark.createDataFrame([("s", 1), ("s", 2)], "station string, k int")
    got = write_unique_table(rows, f"{scratch}/ok", ["station", "k"])
    assert got.count() == 2
    with pytest.raises(FileExistsError):
        write_unique_table(rows, f"{scratch}/ok", ["station", "k"])
    dup = spark.createDataFrame([("s", 1), ("s", 1)], "station string, k int")
    with pytest.raises(KeyConflictError, match="station s"):
        write_unique_table(dup, f"{scratch}/dup", ["station", "k"])
    assert not os.path.exists(f"{scratch}/dup")


def test_compaction_keeps_every_row(spark, scratch):
    rows = [("b", dt.datetime(2024, 1, 31, 23)), ("a", dt.datetime(2024, 2, 1, 0)), ("a", dt.datetime(2024, 1, 5, 1))]
    df = spark.createDataFrame(rows, "station string, date timestamp_ntz")
    got = compact_table(df, f"{scratch}/c", ["station", "date"])
    assert sorted((r.station, r.date) for r in got.collect()) == sorted(rows)
    assert sorted(d for d in os.listdir(f"{scratch}/c") if d.startswith("month=")) == ["month=2024-01-01", "month=2024-02-01"]
    with pytest.raises(FileExistsError):
        compact_table(df, f"{scratch}/c", ["station", "date"])
