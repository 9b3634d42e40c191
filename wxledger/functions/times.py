"""Time handling for naive local report times.

Report times are naive local clock times written as text.  Every function here
works on the text fields and on TIMESTAMP_NTZ arithmetic, so results never
depend on the session time zone or on daylight-saving gaps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A report time in the form yyyy-MM-ddTHH:mm:ss with a valid clock time.
REPORT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _part(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length).try_cast("int")


def report_day(text: Column | str) -> Column:
    """Calendar day of a valid report time text, else null."""
    text = _col(text)
    return F.when(text.rlike(REPORT_TIME_PATTERN), F.substring(text, 1, 10).try_cast("date"))


def is_report_time(text: Column | str) -> Column:
    """True when the text is a real calendar time in form yyyy-MM-ddTHH:mm:ss."""
    return F.coalesce(report_day(text).isNotNull(), F.lit(False))


def time_on_day(day: Column | str, text: Column | str) -> Column:
    """The exact time of a report time text whose calendar ``day`` is already known."""
    day, text = _col(day), _col(text)
    return day.cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), _part(text, 12, 2), _part(text, 15, 2), _part(text, 18, 2).cast("decimal(18,6)")
    )


def hour_on_day(day: Column | str, text: Column | str) -> Column:
    """The nearest hour of a report time text whose calendar ``day`` is already known."""
    day, text = _col(day), _col(text)
    hour = _part(text, 12, 2)
    past = _part(text, 15, 2) * 60 + _part(text, 18, 2)
    up = (past > 1800) | ((past == 1800) & (hour % 2 == 1))
    return day.cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), hour + F.when(up, 1).otherwise(0), F.lit(0), F.lit(0).cast("decimal(18,6)")
    )


def report_time(text: Column | str) -> Column:
    """Parse a report time text to TIMESTAMP_NTZ; invalid text gives null."""
    return time_on_day(report_day(text), text)


def round_to_hour(text: Column | str) -> Column:
    """Nearest whole hour of a report time text; exact half hours go to the even hour.

    00:30:00 goes to 00:00, 01:30:00 to 02:00, 00:30:01 to 01:00, and 23:53
    rounds into the next day.  Invalid text gives null.
    """
    return hour_on_day(report_day(text), text)


def hour_index(ts: Column | str) -> Column:
    """Whole hours since 1970-01-01 00:00 of a naive timestamp, as BIGINT."""
    ts = _col(ts)
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 24 + F.hour(ts)


def month_file_date(file_name: Column | str) -> Column:
    """Month named by a landed file called yyyyMMdd.csv on the first day of a month.

    Any other name (IntervalData.csv, partial downloads, notes, a day other
    than the first) gives null.
    """
    file_name = _col(file_name)
    day = F.call_function("try_to_date", F.substring(file_name, 1, 8), F.lit("yyyyMMdd"))
    ok = file_name.rlike(r"^[0-9]{8}\.csv$") & (F.dayofmonth(day) == 1)
    return F.when(ok, day)


def us_date(text: Column | str) -> Column:
    """Parse MM/dd/yyyy text to a date; anything else gives null."""
    text = _col(text)
    return F.when(
        text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"),
        F.call_function("try_to_date", text, F.lit("MM/dd/yyyy")),
    )
