"""Small inputs built by the tests.  Station names and readings are made up."""

from __future__ import annotations

from wxledger.schemas import MEASURES, RAW_SCHEMA

STATION_LIST = [
    "preamble 1",
    "preamble 2",
    "preamble 3",
    "preamble 4",
    "preamble 5",
    "preamble 6",
    "AWSMSC WBAN NAME",
    "900001 00001 HOUSTON   NORTH FIELD",
    "900002 00002 Houston Mixed Case",
    "012345 00003 LEADING ZERO",
    "900004 00004",
    "900005",
    "",
    "900001 00001 HOUSTON DUPLICATE",
    "\t900006\t00006\tMÜNSTER  TAB FIELD\r",
]


def station_lines(spark, lines=STATION_LIST, list_id=1):
    return spark.createDataFrame(
        [(list_id, i + 1, line) for i, line in enumerate(lines)], "list_id bigint, line_no int, line string"
    )


def raw_reports(spark, rows, fetch_id=1):
    """Raw report rows from (station, date, type, source, dry bulb, precipitation, wind direction)."""
    out = []
    for seq, (station, date, rtype, source, dry, precip, wind) in enumerate(rows, start=1):
        values = {m: None for m in MEASURES}
        values["HourlyDryBulbTemperature"] = dry
        values["HourlyPrecipitation"] = precip
        values["HourlyWindDirection"] = wind
        out.append((fetch_id, seq, station, date, rtype, source, *[values[m] for m in MEASURES]))
    return spark.createDataFrame(out, RAW_SCHEMA)


# Reports of one station around the first of January (made up).
OBSERVATIONS = [
    ("90000100001", "2024-01-01T00:30:00", "FM-15", "7", "50", "0.00", "180"),
    ("90000100001", "2024-01-01T00:53:00", "FM-15", "7", "51s", "T", "VRB"),
    ("90000100001", "2024-01-01T01:00:00", "FM-12", "4", "52", "0.01", "190"),
    ("90000100001", "2024-01-01T01:30:00", "FM-16", "7", "53", "0.02", "200"),
    ("90000100001", "2024-01-01T01:53:00", "FM-15", "7", "-5", "", "210"),
    ("90000100001", "2024-01-01T02:53:00", "FM-15", "7", "54", "0.03s", "220"),
    ("90000100001", "2024-01-01T03:05:00", "FM-16", "10", "55", "0.00", "230"),
    ("90000100001", "2024-01-01T23:53:00", "FM-15", "7", "56", "0.00", "240"),
    ("90000100001", "2024-01-01T23:59:00", "SOD", "O", None, None, None),
    ("90000100001", "2024-01-02T00:53:00", "FM-15", "7", "57", "0.00", "250"),
]
