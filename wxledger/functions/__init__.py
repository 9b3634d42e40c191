"""Column -> Column building blocks; all are built-in Spark expressions."""

from wxledger.functions.measures import clean_numeric, measure_flag_kind, measure_value, whole_number
from wxledger.functions.times import (
    hour_index,
    is_report_time,
    month_file_date,
    report_day,
    report_time,
    round_to_hour,
    us_date,
)

__all__ = [
    "clean_numeric",
    "hour_index",
    "is_report_time",
    "measure_flag_kind",
    "measure_value",
    "month_file_date",
    "report_day",
    "report_time",
    "round_to_hour",
    "us_date",
    "whole_number",
]
