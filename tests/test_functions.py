"""Column functions: cleaning, typing, time parsing and rounding."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wxledger.functions import (
    clean_numeric,
    hour_index,
    is_report_time,
    measure_flag_kind,
    measure_value,
    month_file_date,
    report_time,
    round_to_hour,
    us_date,
    whole_number,
)
from wxledger.plans import audits
from wxledger.schemas import MEASURES

CLEAN_CASES = [
    ("51s", "51"),
    ("T", ""),
    ("-5", "-5"),
    ("+0.03", "0.03"),
    ("1.2.3", "1.2.3"),
    ("-", ""),
    ("0.03s", "0.03"),
    ("VRB", ""),
    ("-0.04", "-0.04"),
    ("  12 ", "12"),
    ("x-5", "5"),
    (None, None),
]


def test_clean_numeric(spark):
    df = spark.createDataFrame(CLEAN_CASES, "raw string, expected string")
    got = df.select("raw", clean_numeric("raw").alias("c"), "expected").collect()
    for r in got:
        assert r.c == r.expected, r


def test_clean_numeric_without_sign(spark):
    df = spark.createDataFrame([("-5",)], "raw string")
    assert df.select(clean_numeric("raw", keep_sign=False)).first()[0] == "5"


VALUE_CASES = [
    # raw, whole, expected
    ("VRB", True, 0),
    ("12.7", True, 12),
    ("-12.7", True, -12),
    ("1.2.3", False, None),
    ("1.2.3", True, None),
    (None, False, 0.0),
    ("", True, 0),
    ("   ", True, 0),
    ("T", False, 0.0),
    ("0.03s", False, 0.03),
    ("51s", True, 51),
    ("M", False, 0.0),
    (".", False, None),
    ("29.95", False, 29.95),
]


@pytest.mark.parametrize("raw,whole,expected", VALUE_CASES)
def test_measure_value(spark, raw, whole, expected):
    df = spark.createDataFrame([(raw,)], "raw string")
    got = df.select(measure_value("raw", whole=whole)).first()[0]
    assert got == expected
    if expected is not None:
        assert isinstance(got, int if whole else float)


def test_measure_value_keeps_nulls_when_asked(spark):
    df = spark.createDataFrame([(None,), ("",)], "raw string")
    assert [r[0] for r in df.select(measure_value("raw", whole=True, fill=None)).collect()] == [None, None]


def test_measure_flag_kind(spark):
    cases = [
        (None, "null"), ("", "blank"), ("  ", "blank"), ("12", "numeric"), ("-0.5", "numeric"),
        ("+1", "numeric"), ("51s", "suspect"), ("T", "trace"), ("VRB", "variable"), ("M", "other"),
        ("1.2.3", "other"), ("*", "other"), (".5", "other"),
    ]
    df = spark.createDataFrame(cases, "raw string, kind string")
    for r in df.select(measure_flag_kind("raw").alias("k"), "kind").collect():
        assert r.k == r.kind


ROUND_CASES = [
    ("2024-01-01T00:30:00", dt.datetime(2024, 1, 1, 0)),
    ("2024-01-01T01:30:00", dt.datetime(2024, 1, 1, 2)),
    ("2024-01-01T02:30:00", dt.datetime(2024, 1, 1, 2)),
    ("2024-01-01T00:30:01", dt.datetime(2024, 1, 1, 1)),
    ("2024-01-01T00:53:00", dt.datetime(2024, 1, 1, 1)),
    ("2024-01-01T23:53:00", dt.datetime(2024, 1, 2, 0)),
    ("2023-12-31T23:59:00", dt.datetime(2024, 1, 1, 0)),
    ("2024-02-29T23:31:00", dt.datetime(2024, 3, 1, 0)),
    ("2024-03-10T02:10:00", dt.datetime(2024, 3, 10, 2)),
    ("2024-03-10T02:40:00", dt.datetime(2024, 3, 10, 3)),
    ("2024-11-03T01:30:00", dt.datetime(2024, 11, 3, 2)),
    ("2024-01-01T23:30:00", dt.datetime(2024, 1, 2, 0)),
    ("2024-01-01T22:30:00", dt.datetime(2024, 1, 1, 22)),
]
INVALID_TIMES = ["2024-03-1", "2024-02-30T01:00:00", "2024-01-01 00:00:00", "2024-01-01T24:00:00",
                 "2024-01-01T00:60:00", "", "2023-02-29T00:00:00", "garbage"]


@pytest.mark.parametrize("tz", ["UTC", "America/Chicago", "Asia/Kolkata"])
def test_round_to_hour_ignores_time_zone(spark, tz):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        df = spark.createDataFrame([(d,) for d, _ in ROUND_CASES] + [(d,) for d in INVALID_TIMES], "d string")
        got = dict(df.select("d", round_to_hour("d").alias("r")).collect())
        for text, expected in ROUND_CASES:
            assert got[text] == expected, text
        for text in INVALID_TIMES:
            assert got[text] is None, text
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_report_time_and_validity(spark):
    df = spark.createDataFrame([("2024-03-10T02:10:05",), ("2024-02-30T01:00:00",), (None,)], "d string")
    got = df.select(report_time("d").alias("t"), is_report_time("d").alias("ok")).collect()
    assert got[0].t == dt.datetime(2024, 3, 10, 2, 10, 5) and got[0].ok
    assert got[1].t is None and not got[1].ok
    assert got[2].t is None and got[2].ok is False


def test_hour_index(spark):
    df = spark.createDataFrame([(dt.datetime(1970, 1, 2, 3, 59),)], "t timestamp_ntz")
    assert df.select(hour_index("t")).first()[0] == 27


def test_month_file_date(spark):
    cases = [
        ("20231101.csv", dt.date(2023, 11, 1)), ("20231102.csv", None), ("IntervalData.csv", None),
        ("20240201.csv.crdownload", None), ("20241301.csv", None), ("notes.txt", None), ("2023110.csv", None),
    ]
    df = spark.createDataFrame(cases, "f string, m date")
    for r in df.select(month_file_date("f").alias("got"), "m").collect():
        assert r.got == r.m


def test_us_date_and_whole_number(spark):
    df = spark.createDataFrame([("02/29/2024", "7"), ("02/30/2024", "O"), ("2/3/2024", "10"), (None, None)], "d string, s string")
    got = df.select(us_date("d"), whole_number("s")).collect()
    assert [tuple(r) for r in got] == [(dt.date(2024, 2, 29), 7), (None, None), (None, 10), (None, None)]


def test_whole_numbers_longer_than_bigint_keep_their_value(spark):
    raw = spark.createDataFrame([("12345678901234567890", "7.9"), ("-5.9", "7.9")], "HourlyWindSpeed string, HourlyVisibility string")
    raw = raw.select("*", *[F.lit(None).cast("string").alias(m) for m in MEASURES if m not in raw.columns])
    found = {r.raw: r.value for r in audits.fill_and_cast_pairs(raw).where("measure = 'HourlyWindSpeed'").collect()}
    assert found == {"12345678901234567890": 12345678901234567890.0, "-5.9": -5.0}
