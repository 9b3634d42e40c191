"""Cleaning and typing of raw measure text.

Archive measures arrive as text with flags: a trailing ``s`` marks a suspect
value, ``T`` a trace of precipitation, ``VRB`` a variable wind, ``M`` a missing
value, plus stray signs and residue.  The cleaning keeps digits, the decimal
point and a leading minus; missing values become 0 and residue that is still
not a number becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as it may appear in a raw measure: optional sign, digits,
# optional fraction.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_numeric(raw: Column | str, keep_sign: bool = True) -> Column:
    """Delete every character except digits and '.'; keep a leading minus.

    The minus is kept only when the raw text starts with '-' and at least one
    digit remains, so '-5' stays '-5' while '-' becomes ''.  With
    ``keep_sign=False`` the sign is dropped as well.  Null stays null.

    Most texts are already clean numbers; those are recognised with a cheap
    character ``translate`` and only flagged texts go through the regex.
    """
    raw = _col(raw)
    junk = F.translate(raw, "0123456789.", "")
    digits = (
        F.when(junk == "", raw)
        .when((junk == "-") & raw.startswith("-"), F.call_function("substr", raw, F.lit(2)))
        .otherwise(F.regexp_replace(raw, r"[^0-9.]", ""))
    )
    if not keep_sign:
        return digits
    signed = raw.startswith("-") & (F.translate(digits, ".", "") != "")
    return F.when(signed, F.concat(F.lit("-"), digits)).otherwise(digits)


def value_from_clean(raw: Column | str, cleaned: Column | str, whole: bool, fill: float | None = 0.0) -> Column:
    """Typed measure from its raw text and its already cleaned text (see :func:`measure_value`)."""
    raw, cleaned = _col(raw), _col(cleaned)
    number = cleaned.try_cast("double")
    missing = raw.isNull() | (cleaned == "")
    if whole:
        fill_value = F.lit(None).cast("bigint") if fill is None else F.lit(int(fill)).cast("bigint")
        return F.when(missing, fill_value).otherwise(number.try_cast("bigint"))
    fill_value = F.lit(None).cast("double") if fill is None else F.lit(float(fill))
    return F.when(missing, fill_value).otherwise(number)


def measure_value(raw: Column | str, whole: bool, fill: float | None = 0.0) -> Column:
    """Typed value of a raw measure.

    Null raw text or an empty cleaned text gives ``fill`` (0 by default, as the
    stored table keeps missing measures as 0).  Cleaned text that still is not
    a number, such as '1.2.3', gives null.  Whole-number measures truncate
    toward zero and come back as BIGINT; the others as DOUBLE.
    """
    return value_from_clean(raw, clean_numeric(raw), whole, fill)


def measure_flag_kind(raw: Column | str) -> Column:
    """Classify raw measure text for profiling.

    One of null, blank (empty or white space only), numeric, suspect (a number
    followed by 's'), trace ('T'), variable ('VRB') or other.
    """
    raw = _col(raw)
    return (
        F.when(raw.isNull(), F.lit("null"))
        .when(raw.rlike(r"^\s*$"), F.lit("blank"))
        .when(raw.rlike(NUMBER_PATTERN), F.lit("numeric"))
        .when(raw.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?s$"), F.lit("suspect"))
        .when(raw == "T", F.lit("trace"))
        .when(raw == "VRB", F.lit("variable"))
        .otherwise(F.lit("other"))
    )


def whole_number(text: Column | str) -> Column:
    """A code read as a whole number: optional sign and digits only, else null."""
    text = _col(text)
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))
