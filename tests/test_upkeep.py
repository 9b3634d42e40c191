"""The live store, and the daily load with its fetch."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wxledger import jobs
from wxledger.plans import weather
from wxledger.sources.station_list import parse_station_list


def rows(df):
    return sorted(map(tuple, df.select("station", "station_name", "date").collect()))


def test_fetch_and_load_fails_without_appending(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    catalog = parse_station_list(spark.read.parquet(f"{folder}/station_lines.parquet"))
    facts = spark.read.parquet(f"{folder}/hrly_wx.parquet")
    load = [catalog, facts, f"{scratch}/new", "2024-03-15", "http://archive.invalid"]
    with pytest.raises(Exception, match="archive request for station [0-9]+ failed with status 503"):
        weather.fetch_and_load(*load, opener=lambda url, timeout: (503, b""))
    assert weather.fetch_and_load(*load, opener=lambda url, timeout: (200, b"")).count() == 0


def test_merged_stations_have_each_hour_once(spark, data_root):
    merged = jobs.station_rename_merge(spark, f"{data_root}/sf0.01")
    assert merged.groupBy("station", "date").count().filter(F.col("count") > 1).isEmpty()
