"""Physical plans: pushdown, pruning, broadcasts, no sort of whole files, no Python on the hot path."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from helpers import OBSERVATIONS, raw_reports, station_lines
from wxledger import jobs
from wxledger.operators import dedup
from wxledger.plans import weather
from wxledger.sources.station_list import parse_station_list


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def sorts_before_shuffle(df) -> bool:
    """Whether rows are sorted in the task that reads them: below the last exchange of the plan's branch that scans reports."""
    branch = physical(df).split("In(REPORT_TYPE")[0]
    return "Sort [" in branch[branch.rindex("Exchange ") :]


def test_normalize_plan(spark, data_root):
    plan = physical(jobs.normalize_observations(spark, f"{data_root}/sf0.01"))
    assert "PushedFilters: [In(REPORT_TYPE, [FM-12,FM-15,FM-16])]" in plan
    assert "WindowGroupLimit" in plan and not sorts_before_shuffle(jobs.normalize_observations(spark, f"{data_root}/sf0.01"))
    assert "BroadcastHashJoin" in plan
    for python in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python not in plan


def test_rebuild_sorts_only_shuffled_reports(spark, data_root):
    raw, lines = (spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet") for name in ("obs_raw", "station_lines"))
    assert not sorts_before_shuffle(weather.full_history_rebuild_rows(raw, parse_station_list(lines)))


def test_backfill_sorts_only_shuffled_reports(spark, data_root):
    assert not sorts_before_shuffle(jobs.weather_backfill_range(spark, f"{data_root}/sf0.01"))


@pytest.mark.parametrize("job", [jobs.normalize_observations, jobs.weather_backfill_range, "rebuild"])
def test_more_reports_are_sorted_by_more_tasks(spark, data_root, monkeypatch, job):
    raw, lines = (spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet") for name in ("obs_raw", "station_lines"))

    def plan() -> str:
        return physical(weather.full_history_rebuild_rows(raw, parse_station_list(lines)) if job == "rebuild" else job(spark, f"{data_root}/sf0.01"))

    assert "REPARTITION_BY_COL" in plan() and "REPARTITION_BY_NUM" not in plan()
    monkeypatch.setattr(dedup, "REPORT_BYTES", 1000)
    tasks = re.search(r"hashpartitioning\(STATION[^)]*, (\d+)\), REPARTITION_BY_NUM", plan())
    assert int(tasks[1]) >= 100


def test_settled_hours_reads_three_columns(spark, data_root):
    plan = physical(jobs.settled_hours_by_station(spark, f"{data_root}/sf0.01"))
    assert "ReadSchema: struct<STATION:string,DATE:string,REPORT_TYPE:string>" in plan


def test_trim_joins_by_broadcast(spark):
    catalog = parse_station_list(station_lines(spark))
    rows = weather.full_history_rebuild_rows(raw_reports(spark, OBSERVATIONS), catalog)
    # Adaptive execution picks the joins by measured size, so the plan is known after a run.
    rows.collect()
    plan = physical(rows).split("== Initial Plan ==")[0]
    assert "Final Plan" in plan
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan
