"""The command-line entry point lists the jobs and writes a job's result."""

from __future__ import annotations

import os

from wxledger import jobs
from wxledger.__main__ import job_names, main


def test_lists_every_job(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert listed == job_names()
    assert {"incremental_weather_load", "settled_hours_by_station", "meter_gap_report"} <= set(listed)


def test_writes_a_job_result(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    main(["coverage_summary", folder, "--output", f"{scratch}/out"])
    written = spark.read.parquet(f"{scratch}/out")
    assert sorted(written.collect()) == sorted(jobs.coverage_summary(spark, folder).collect())


def test_run_day_and_store_reach_the_daily_load(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    main(["incremental_weather_load", folder, "--run-day", "2024-03-14", "--store", f"{scratch}/s", "--output", f"{scratch}/new"])
    assert os.path.isdir(f"{scratch}/s/version=2") and spark.read.parquet(f"{scratch}/new").count() > 0
