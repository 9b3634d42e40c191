"""Shared DuckDB SQL fragments for the reference queries that test the jobs.

The reference SQL restates each job's result independently of Spark, over
views named after the stored tables.  Identifiers are case-insensitive in
DuckDB, so rounded hours are called ``hr`` while raw ``DATE`` is in scope.
"""

from __future__ import annotations

from wxledger.schemas import MEASURE_TYPES, MEASURES

# Catalog rows parsed from station list lines, and the first name per id.
CATALOG = r"""
catalog AS (
    SELECT t[1] AS awsmsc, t[2] AS wban, array_to_string(t[3:], ' ') AS name,
           t[1] || t[2] AS station, list_id, CAST(line_no AS INTEGER) AS line_no
    FROM (SELECT list_id, line_no, regexp_extract_all(line, '[^ \t\r\n]+') AS t
          FROM station_lines WHERE line_no > 7)
    WHERE len(t) >= 2
),
names AS (
    SELECT station, arg_min(name, (list_id, line_no)) AS station_name FROM catalog GROUP BY station
)"""

TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"

# Raw rows with a valid report time: exact time ``ts``, rounded hour ``hr``.
TIMED = rf"""
timed AS (
    SELECT *, CAST(day_ AS TIMESTAMP) + to_hours(hh_) + to_minutes(mi_) + to_seconds(ss_) AS ts,
           CAST(day_ AS TIMESTAMP) + to_hours(hh_ + CASE WHEN mi_ * 60 + ss_ > 1800
                OR (mi_ * 60 + ss_ = 1800 AND hh_ % 2 = 1) THEN 1 ELSE 0 END) AS hr
    FROM (SELECT *, TRY_CAST(substr(DATE, 1, 10) AS DATE) AS day_,
                 CAST(substr(DATE, 12, 2) AS INTEGER) AS hh_, CAST(substr(DATE, 15, 2) AS INTEGER) AS mi_,
                 CAST(substr(DATE, 18, 2) AS INTEGER) AS ss_
          FROM obs_raw WHERE regexp_matches(DATE, '{TIME_PATTERN}'))
    WHERE day_ IS NOT NULL
),
hourly AS (
    SELECT * FROM timed WHERE REPORT_TYPE IN ('FM-12', 'FM-15', 'FM-16')
)"""


def clean(x: str) -> str:
    digits = f"regexp_replace({x}, '[^0-9.]', '', 'g')"
    return f"(CASE WHEN {x} LIKE '-%' AND regexp_matches({digits}, '[0-9]') THEN '-' || {digits} ELSE {digits} END)"


def value(x: str, whole: bool) -> str:
    c = clean(x)
    number = f"TRY_CAST({c} AS DOUBLE)"
    if whole:
        return f"(CASE WHEN {x} IS NULL OR {c} = '' THEN 0 ELSE TRY_CAST(trunc({number}) AS BIGINT) END)"
    return f"(CASE WHEN {x} IS NULL OR {c} = '' THEN 0.0 ELSE {number} END)"


def typed_measures(prefix: str = "") -> str:
    """The 14 typed measure columns in stored order."""
    cols = sorted(MEASURES, key=str.lower)
    return ",\n           ".join(
        f"{value(prefix + m, MEASURE_TYPES[m] == 'bigint')} AS {m.lower()}" for m in cols
    )


HOURLY_OUT = (
    "station, station_name, date, report_type, source, "
    + ", ".join(m.lower() for m in sorted(MEASURES, key=str.lower))
)

# One best row per station and rounded hour, typed, from any ``hourly``-shaped CTE ``src``.
def best_hourly(src: str = "hourly", name: str = "best") -> str:
    return f"""
{name} AS (
    SELECT STATION AS station, hr AS date_, REPORT_TYPE AS report_type, SOURCE AS source,
           {typed_measures()}
    FROM (SELECT *, row_number() OVER (PARTITION BY STATION, hr
                     ORDER BY SOURCE DESC NULLS LAST, fetch_id DESC, seq DESC) AS rn_ FROM {src})
    WHERE rn_ = 1
)"""


def settle(src: str, name: str = "settled") -> str:
    """Rows of ``src`` (station, date_) without each station's last calendar day."""
    return f"""
{name} AS (
    SELECT s.* FROM {src} s
    JOIN (SELECT station, CAST(max(date_) AS DATE) AS last_day FROM {src} GROUP BY station) l USING (station)
    WHERE CAST(s.date_ AS DATE) < l.last_day
)"""


def named(src: str) -> str:
    """Final hourly-table projection of ``src`` with catalog names."""
    cols = HOURLY_OUT.replace("station_name, date,", "n.station_name, s.date_ AS date,").replace(
        "station, n.station_name", "s.station, n.station_name"
    )
    return f"SELECT {cols} FROM {src} s JOIN names n USING (station)"
