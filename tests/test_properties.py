"""Column functions against plain-Python statements of the same rules, on random input."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from wxledger.functions import clean_numeric, measure_value, round_to_hour


def nearest_hour(t: dt.datetime) -> dt.datetime:
    floor = t.replace(minute=0, second=0)
    past = t - floor
    half = dt.timedelta(minutes=30)
    if past > half or (past == half and floor.hour % 2 == 1):
        return floor + dt.timedelta(hours=1)
    return floor


def cleaned(raw: str | None) -> str | None:
    if raw is None:
        return None
    digits = re.sub(r"[^0-9.]", "", raw)
    return "-" + digits if raw.startswith("-") and re.search(r"[0-9]", digits) else digits


def typed(raw: str | None, whole: bool):
    c = cleaned(raw)
    if raw is None or c == "":
        return 0 if whole else 0.0
    try:
        v = float(c)
    except ValueError:
        return None
    return int(v) if whole else v


times = st.datetimes(dt.datetime(1990, 1, 1), dt.datetime(2030, 12, 31)).map(lambda t: t.replace(microsecond=0))
dirty = st.one_of(
    st.none(),
    st.text(alphabet="0123456789.-+sTVRBM* ,", max_size=12),
    st.from_regex(r"-?[0-9]{1,4}(\.[0-9]{1,3})?[sT]?", fullmatch=True),
)


@settings(max_examples=10, deadline=None)
@given(st.lists(times, min_size=1, max_size=200))
def test_round_to_hour_matches_datetime_arithmetic(spark, values):
    df = spark.createDataFrame([(t.strftime("%Y-%m-%dT%H:%M:%S"),) for t in values], "d string")
    got = [r[0] for r in df.select(round_to_hour("d")).collect()]
    assert got == [nearest_hour(t) for t in values]


@settings(max_examples=10, deadline=None)
@given(st.lists(dirty, min_size=1, max_size=200))
def test_cleaning_and_typing_match_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    got = df.select(
        clean_numeric("raw").alias("c"),
        measure_value("raw", whole=True).alias("w"),
        measure_value("raw", whole=False).alias("f"),
    ).collect()
    for v, r in zip(values, got):
        assert r.c == cleaned(v), v
        assert r.w == typed(v, True), v
        assert r.f == typed(v, False), v


tokens = st.text(alphabet="ABCÜé0123456789-.", min_size=1, max_size=6)
gaps = st.text(alphabet=" \t", min_size=1, max_size=3)


@st.composite
def station_line(draw):
    words = draw(st.lists(tokens, min_size=0, max_size=6))
    seps = [draw(gaps) for _ in words]
    lead, trail = draw(st.sampled_from(["", " ", "\t"])), draw(st.sampled_from(["", " ", "\r", " \r"]))
    return lead + "".join(w + s for w, s in zip(words, seps)).rstrip(" \t") + trail


@settings(max_examples=10, deadline=None)
@given(st.lists(station_line(), min_size=1, max_size=40))
def test_station_lines_split_like_python(spark, lines):
    from wxledger.sources.station_list import parse_station_list

    # Made-up lists: six preamble lines and a header, then the generated lines.
    text = ["p"] * 6 + ["AWSMSC WBAN NAME"] + lines
    df = spark.createDataFrame([(1, i + 1, t) for i, t in enumerate(text)], "list_id bigint, line_no int, line string")
    got = [(r.line_no, r.awsmsc, r.wban, r.name) for r in parse_station_list(df).orderBy("line_no").collect()]
    expected = []
    for i, line in enumerate(lines, start=8):
        parts = line.replace("\r", " ").split()
        if len(parts) >= 2:
            expected.append((i, parts[0], parts[1], " ".join(parts[2:])))
    assert got == expected
