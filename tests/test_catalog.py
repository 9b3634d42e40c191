"""Station list parsing, name lookup, selection, duplicate audit and bootstrap."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from helpers import station_lines
from wxledger.plans import catalog
from wxledger.sources.station_list import parse_station_list, read_station_list_text


def test_parse_station_list(spark):
    got = parse_station_list(station_lines(spark)).orderBy("line_no").collect()
    assert [(r.station, r.name, r.line_no) for r in got] == [
        ("90000100001", "HOUSTON NORTH FIELD", 8),
        ("90000200002", "Houston Mixed Case", 9),
        ("01234500003", "LEADING ZERO", 10),
        ("90000400004", "", 11),
        ("90000100001", "HOUSTON DUPLICATE", 14),
        ("90000600006", "MÜNSTER TAB FIELD", 15),
    ]
    assert got[2].awsmsc == "012345" and got[2].wban == "00003"


def test_first_name_wins_and_unknown_id_fails(spark):
    cat = parse_station_list(station_lines(spark))
    names = dict(catalog.station_names(cat).collect())
    assert names["90000100001"] == "HOUSTON NORTH FIELD"
    assert names["90000400004"] == ""
    seen = spark.createDataFrame([("90000100001",), ("01234500003",)], "station string")
    assert sorted(catalog.lookup_station_names(seen, cat).collect()) == [
        ("01234500003", "LEADING ZERO"),
        ("90000100001", "HOUSTON NORTH FIELD"),
    ]
    unknown = spark.createDataFrame([("1234500003",)], "station string")
    with pytest.raises(PySparkException, match="1234500003"):
        catalog.lookup_station_names(unknown, cat).collect()


def test_first_name_across_lists(spark):
    two = station_lines(spark, ["p"] * 6 + ["AWSMSC WBAN NAME", "900009 00009 SECOND LIST"], list_id=2).unionByName(
        station_lines(spark, ["p"] * 6 + ["AWSMSC WBAN NAME", "900009 00009 FIRST LIST"], list_id=1)
    )
    assert catalog.station_names(parse_station_list(two)).first().station_name == "FIRST LIST"


def test_select_stations_is_case_sensitive(spark):
    cat = parse_station_list(station_lines(spark))
    got = catalog.select_stations(cat, "HOUSTON", ["01234500003"]).select("station", "line_no").collect()
    assert sorted(got) == [("01234500003", 10), ("90000100001", 8), ("90000100001", 14)]


def test_duplicate_station_ids(spark):
    got = catalog.duplicate_station_ids(parse_station_list(station_lines(spark))).collect()
    assert [tuple(r) for r in got] == [("90000100001", 2, "HOUSTON NORTH FIELD", 2)]


def test_bootstrap_builds_once(spark, scratch):
    location = os.path.join(scratch, "stations")
    lines = station_lines(spark)
    manual = [("700637", "00223", "MADE UP FIELD")]
    first = catalog.load_or_bootstrap_catalog(spark, location, lines, manual)
    files = sorted(os.listdir(location))
    second = catalog.load_or_bootstrap_catalog(spark, location, lines, manual)
    assert sorted(os.listdir(location)) == files
    assert sorted(first.collect(), key=repr) == sorted(second.collect(), key=repr)
    assert first.count() == 7
    added = first.filter(F.col("list_id").isNull()).first()
    assert added.station == "70063700223"


def test_read_station_list_text(spark, scratch):
    path = os.path.join(scratch, "list.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(["p"] * 6 + ["AWSMSC WBAN NAME", "900001 00001 A B", "900002 00002"]) + "\n")
    got = parse_station_list(read_station_list_text(spark, [path])).collect()
    assert [(r.station, r.name, r.line_no, r.list_id) for r in got] == [
        ("90000100001", "A B", 8, 1),
        ("90000200002", "", 9, 1),
    ]


def test_manual_station_without_name_is_dropped(spark):
    manual = [("700637", "00223", "MADE UP FIELD"), ("700001", "00001", None), ("700002", "00002", "")]
    built = catalog.build_catalog(station_lines(spark), manual)
    stations = {r.station for r in built.filter(F.col("list_id").isNull()).collect()}
    assert stations == {"70063700223", "70000200002"}
