"""DataFrame -> DataFrame operators shared by the jobs."""

from wxledger.operators.dedup import keep_best, last_day_per_station, trim_last_day
from wxledger.operators.ordering import global_rank
from wxledger.operators.reports import filter_report_types, hourly_reports, union_batches

__all__ = [
    "filter_report_types",
    "global_rank",
    "hourly_reports",
    "keep_best",
    "last_day_per_station",
    "trim_last_day",
    "union_batches",
]
