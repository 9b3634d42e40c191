"""Reading landed CSV files and fetching from the archive."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from wxledger.schemas import REPORT_HEADER
from wxledger.sources.csv_files import read_csv_by_header, read_csv_with_header

HEADER = ",".join(REPORT_HEADER)
# Made-up report lines: a flagged value, an empty field, a quoted comma and a cut-off last line.
LINES = [
    "90000100001,2024-01-01T00:53:00,FM-15,7,29.95,34,51s,T,,,,,,,,VRB,,5",
    '90000100001,2024-01-01T01:53:00,"SOD  ",O,,,,,,,,,,,,,,"a,b"',
    "90000100001,2024-01-0",
]


def write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_read_csv_with_header_numbers_lines(spark, scratch):
    write(f"{scratch}/f1/a.csv", [HEADER, *LINES])
    write(f"{scratch}/f2/b.csv", [HEADER, LINES[0]])
    got = read_csv_with_header(spark, scratch, REPORT_HEADER).orderBy("path", "seq").collect()
    assert [(os.path.basename(r.path), r.seq) for r in got] == [("a.csv", 1), ("a.csv", 2), ("a.csv", 3), ("b.csv", 1)]
    first, second, cut = got[0], got[1], got[2]
    assert first.HourlyDryBulbTemperature == "51s" and first.HourlyPressureChange is None
    assert first.HourlyWindDirection == "VRB"
    assert second.REPORT_TYPE == "SOD  " and second.HourlyWindSpeed == "a,b"
    assert cut.DATE == "2024-01-0" and cut.REPORT_TYPE is None


def test_unexpected_header_fails_naming_file(spark, scratch):
    write(f"{scratch}/bad.csv", ["STATION,DATE", "1,2"])
    with pytest.raises(PySparkException, match="bad.csv"):
        read_csv_with_header(spark, scratch, REPORT_HEADER).collect()


def test_read_by_header_aligns_columns(spark, scratch):
    write(f"{scratch}/old/20230601.csv", ["meter_id,usage_date,kwh", "m1,06/01/2023,0.5"])
    write(f"{scratch}/new/20230701.csv", ["meter_id,usage_date,kwh,flow", "m1,07/01/2023,0.7,Consumption"])
    write(f"{scratch}/new2/20230801.csv", ["usage_date,meter_id,flow,kwh", "08/01/2023,m1,Surplus Generation,0.1"])
    got = read_csv_by_header(spark, scratch, ["meter_id", "usage_date", "kwh", "flow"]).orderBy("usage_date").collect()
    assert [(r.meter_id, r.usage_date, r.kwh, r.flow, r.line_no) for r in got] == [
        ("m1", "06/01/2023", "0.5", None, 2),
        ("m1", "07/01/2023", "0.7", "Consumption", 2),
        ("m1", "08/01/2023", "0.1", "Surplus Generation", 2),
    ]


def test_csv_quotes_line_breaks_and_wide_files(spark, scratch):
    # Made-up values with all that quoting allows.
    write(f"{scratch}/my files/a.csv", ['"note","id"', '"say ""hi"", ok",1', '"two', 'lines",2', ",3"])
    got = read_csv_with_header(spark, scratch, ["id", "note"]).orderBy("seq").collect()
    assert [(r.seq, r.id, r.note) for r in got] == [(1, "1", 'say "hi", ok'), (2, "2", "two\nlines"), (3, "3", None)]
    write(f"{scratch}/wide/b.csv", [",".join(f"c{i}" for i in range(100)), ",".join(map(str, range(100)))])
    assert read_csv_by_header(spark, f"{scratch}/wide", ["c99", "c7", "other"]).collect()[0][1:] == (2, "99", "7", None)


def test_paths_with_blanks_stay_as_named(spark, scratch):
    folder = os.path.join(scratch, "my data+100%", "m")
    os.makedirs(folder)
    write(os.path.join(folder, "a b.csv"), ["x,y", "1,2"])
    row = read_csv_by_header(spark, os.path.join(scratch, "*", "m"), ["x", "y"]).first()
    assert row.path.endswith("/my data+100%/m/a b.csv") and (row.x, row.y) == ("1", "2")
