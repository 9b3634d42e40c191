"""Normalizing reports, holding back the last day, planning and running loads."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from helpers import OBSERVATIONS, raw_reports, station_lines
from wxledger.operators.dedup import trim_last_day
from wxledger.plans import weather
from wxledger.plans.backfill import backfill_in_month_chunks, month_starts, replay_daily_loads
from wxledger.schemas import HOURLY_COLUMNS, HOURLY_KEY, HOURLY_SCHEMA
from wxledger.sinks.tables import KeyConflictError, append_unique
from wxledger.sources.station_list import parse_station_list

H = dt.datetime


@pytest.fixture()
def catalog(spark):
    return parse_station_list(station_lines(spark))


def empty_facts(spark):
    return spark.createDataFrame([], HOURLY_SCHEMA)


def test_normalize_observations(spark, catalog):
    got = weather.normalize_observations(raw_reports(spark, OBSERVATIONS), catalog)
    assert got.columns == HOURLY_COLUMNS
    rows = [
        (r.date, r.hourlydrybulbtemperature, r.hourlyprecipitation, r.hourlywinddirection, r.source)
        for r in got.orderBy("date").collect()
    ]
    assert rows == [
        (H(2024, 1, 1, 0), 50, 0.0, 180, "7"),
        (H(2024, 1, 1, 1), 51, 0.0, 0, "7"),
        (H(2024, 1, 1, 2), -5, 0.0, 210, "7"),
        (H(2024, 1, 1, 3), 54, 0.03, 220, "7"),
        (H(2024, 1, 2, 0), 56, 0.0, 240, "7"),
        (H(2024, 1, 2, 1), 57, 0.0, 250, "7"),
    ]
    assert {r.station_name for r in got.collect()} == {"HOUSTON NORTH FIELD"}


def test_null_source_ranks_lowest_and_file_breaks_ties(spark, catalog):
    a = raw_reports(spark, [("90000100001", "2024-01-01T00:10:00", "FM-15", None, "1", None, None)], fetch_id=9)
    b = raw_reports(spark, [("90000100001", "2024-01-01T00:20:00", "FM-15", "1", "2", None, None)], fetch_id=1)
    c = raw_reports(spark, [("90000100001", "2024-01-01T00:20:00", "FM-15", "1", "3", None, None)], fetch_id=2)
    got = weather.normalize_observations(a.unionByName(b).unionByName(c), catalog).first()
    assert got.hourlydrybulbtemperature == 3


def test_dedup_exact_time_ranks_sources_as_numbers(spark):
    rows = [
        ("90000100001", "2024-01-01T00:53:00", "FM-15", "7", "1", None, None),
        ("90000100001", "2024-01-01T00:53:00", "FM-15", "10", "2", None, None),
        ("90000100001", "2024-01-01T00:53:00", "FM-15", "O", "3", None, None),
    ]
    from wxledger.operators.reports import hourly_reports

    best = weather.dedup_exact_time(hourly_reports(raw_reports(spark, rows))).collect()
    assert [(r.SOURCE, r.HourlyDryBulbTemperature) for r in best] == [("10", "2")]


def test_trim_keeps_first_day(spark, catalog):
    hourly = weather.normalize_observations(raw_reports(spark, OBSERVATIONS), catalog)
    kept = trim_last_day(hourly).orderBy("date").collect()
    assert [r.date for r in kept] == [H(2024, 1, 1, h) for h in range(4)]
    one_day = hourly.filter(F.to_date("date") == F.lit("2024-01-02").cast("date"))
    assert trim_last_day(one_day).count() == 0


@pytest.mark.parametrize(
    "mark,expected",
    [
        (None, (dt.date(2000, 1, 1), dt.date(2024, 1, 10))),
        (H(2024, 1, 1, 3), (dt.date(2024, 1, 2), dt.date(2024, 1, 10))),
        (H(2024, 1, 9, 23), (dt.date(2024, 1, 10), dt.date(2024, 1, 10))),
        (H(2024, 1, 10, 0), None),
    ],
)
def test_plan_incremental_ranges(spark, catalog, mark, expected):
    facts = empty_facts(spark)
    if mark is not None:
        row = {f.name: (0.0 if f.dataType.typeName() == "double" else 0) for f in HOURLY_SCHEMA.fields}
        row.update(station="90000100001", station_name="X", date=mark, report_type="FM-15", source="7")
        facts = spark.createDataFrame([tuple(row[c] for c in HOURLY_COLUMNS)], HOURLY_SCHEMA)
    plan = weather.plan_incremental_ranges(catalog, facts, "2024-01-10", lookback_days=0)
    got = {r.station: (r.start_date, r.end_date) for r in plan.collect()}
    assert got.get("90000100001") == expected
    assert plan.count() == len({r.station for r in catalog.collect()}) - (expected is None)


def test_lookback_recovers_hour_across_midnight(spark, catalog, scratch):
    raw = raw_reports(spark, OBSERVATIONS)
    first = weather.incremental_load(raw, catalog, empty_facts(spark), f"{scratch}/t1", "2024-01-10")
    assert sorted(r.date for r in first.collect()) == [H(2024, 1, 1, h) for h in range(4)]
    more = raw.unionByName(
        raw_reports(spark, [("90000100001", "2024-01-03T05:53:00", "FM-15", "7", "60", "0", "10")], fetch_id=2)
    )
    stored = spark.read.parquet(f"{scratch}/t1")
    with_lookback = weather.incremental_rows(more, catalog, stored, "2024-01-10")
    without = weather.incremental_rows(more, catalog, stored, "2024-01-10", lookback_days=0)
    assert sorted(r.date for r in with_lookback.collect()) == [H(2024, 1, 2, 0), H(2024, 1, 2, 1)]
    assert sorted(r.date for r in without.collect()) == [H(2024, 1, 2, 1)]


def test_rerun_adds_nothing_and_error_mode_fails(spark, catalog, scratch):
    raw = raw_reports(spark, OBSERVATIONS)
    target = f"{scratch}/store"
    appended = weather.incremental_load(raw, catalog, empty_facts(spark), target, "2024-01-10")
    assert appended.count() == 4
    stored = spark.read.parquet(target)
    batch = weather.full_history_rebuild_rows(raw, catalog)
    assert append_unique(batch, stored, target, HOURLY_KEY, mode="skip").count() == 0
    with pytest.raises(KeyConflictError, match="90000100001"):
        append_unique(batch, stored, f"{scratch}/other", HOURLY_KEY, mode="error")
    assert not os.path.exists(f"{scratch}/other")
    assert spark.read.parquet(target).count() == 4


def test_renamed_station_does_not_conflict(spark, catalog, scratch):
    raw = raw_reports(spark, OBSERVATIONS)
    batch = weather.full_history_rebuild_rows(raw, catalog)
    renamed = batch.withColumn("station_name", F.lit("OLD NAME"))
    got = append_unique(batch, renamed, f"{scratch}/s", HOURLY_KEY, mode="error")
    assert got.count() == batch.count()


def test_two_loads_equal_one_load(spark, catalog, scratch):
    raw = raw_reports(spark, OBSERVATIONS).unionByName(
        raw_reports(spark, [("90000100001", "2024-01-03T05:53:00", "FM-15", "7", "60", "0", "10")], fetch_id=2)
    )
    target = f"{scratch}/inc"
    early = raw.filter(F.col("DATE") < "2024-01-02T10:00:00")
    weather.incremental_load(early, catalog, empty_facts(spark), target, "2024-01-02")
    weather.incremental_load(raw, catalog, spark.read.parquet(target), target, "2024-01-10")
    once = weather.incremental_rows(raw, catalog, empty_facts(spark), "2024-01-10")
    assert sorted(spark.read.parquet(target).select(*HOURLY_COLUMNS).collect()) == sorted(once.collect())


def test_backfill_chunks_restart(spark, catalog, scratch):
    rows = [
        ("90000100001", "2023-01-31T23:53:00", "FM-15", "7", "1", None, None),
        ("90000100001", "2023-02-01T00:53:00", "FM-15", "7", "2", None, None),
        ("90000100001", "2023-03-15T10:00:00", "FM-15", "7", "3", None, None),
    ]
    raw = raw_reports(spark, rows)
    months = month_starts("2023-01-01", "2023-03-01")
    assert months == [dt.date(2023, 1, 1), dt.date(2023, 2, 1), dt.date(2023, 3, 1)]
    target, progress = f"{scratch}/rows", f"{scratch}/progress"
    backfill_in_month_chunks(raw, catalog, months[:2], target, progress)
    got = backfill_in_month_chunks(raw, catalog, months, target, progress)
    assert sorted(r.date for r in got.collect()) == [
        H(2023, 1, 31, 23, 53), H(2023, 2, 1, 0, 53), H(2023, 3, 15, 10)
    ]
    assert spark.read.parquet(progress).count() == 3
    whole = weather.backfill_range(raw, catalog, "2023-01-01", "2023-03-31")
    assert sorted(got.collect()) == sorted(whole.collect())


def test_backfill_progress_belongs_to_its_stations(spark, catalog, scratch):
    rows = [(s, "2023-01-05T10:00:00", "FM-15", "7", "1", None, None) for s in ("90000100001", "90000200002")]
    raw, months = raw_reports(spark, rows), month_starts("2023-01-01", "2023-01-01")
    for _ in range(2):
        for station in ("90000100001", "90000200002"):
            got = backfill_in_month_chunks(raw, catalog, months, f"{scratch}/rows", f"{scratch}/progress", [station])
            assert [r.station for r in got.collect()] == [station]


def test_replay_appends_each_key_once(spark, catalog, scratch):
    raw = raw_reports(spark, OBSERVATIONS)
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)]
    got = replay_daily_loads(raw, catalog, empty_facts(spark), days, f"{scratch}/replay")
    keys = [tuple(r) for r in got.select(*HOURLY_KEY).collect()]
    assert len(keys) == len(set(keys))
    by_day = {}
    for r in got.collect():
        by_day.setdefault(r.run_date, []).append(r.date)
    assert sorted(by_day[dt.date(2024, 1, 2)]) == [H(2024, 1, 1, h) for h in range(4)]


def test_results_ignore_partitioning_and_time_zone(spark, catalog):
    raw = raw_reports(spark, OBSERVATIONS)
    base = sorted(weather.full_history_rebuild_rows(raw, catalog).collect())
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert sorted(weather.full_history_rebuild_rows(raw.repartition(5), catalog).collect()) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_tz)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)


def test_replay_of_one_run_day_equals_daily_load(spark, data_root):
    from wxledger import jobs
    from wxledger.sources.tables import read_table

    folder = f"{data_root}/sf0.01"
    raw, facts = read_table(spark, folder, "obs_raw"), read_table(spark, folder, "hrly_wx")
    cat = parse_station_list(read_table(spark, folder, "station_lines"))
    from wxledger.config import run_path

    replayed = replay_daily_loads(raw, cat, facts, [dt.date(2024, 3, 15)], run_path(spark, "replay_one"))
    daily = jobs.incremental_weather_load(spark, folder)
    assert sorted(replayed.drop("run_date").collect()) == sorted(daily.collect())


def test_fill_none_and_strict(spark, catalog):
    from pyspark.errors import PySparkException

    rows = [("90000100001", "2024-01-01T00:53:00", "FM-15", "7", None, "1.2.3", "T")]
    raw = raw_reports(spark, rows)
    kept = weather.normalize_observations(raw, catalog, fill=None).first()
    assert kept.hourlydrybulbtemperature is None and kept.hourlyprecipitation is None
    assert kept.hourlywinddirection is None
    assert weather.normalize_observations(raw, catalog).first().hourlydrybulbtemperature == 0
    with pytest.raises(PySparkException, match="1.2.3"):
        weather.normalize_observations(raw, catalog, strict=True).collect()


def test_load_appends_into_compacted_month_partitions(spark, catalog, scratch):
    from wxledger.sinks.tables import compact_table

    raw = raw_reports(spark, OBSERVATIONS)
    first = raw.filter(F.col("DATE") < "2024-01-02T10:00:00")
    weather.incremental_load(first, catalog, empty_facts(spark), f"{scratch}/flat", "2024-01-02")
    store = f"{scratch}/store"
    compact_table(spark.read.parquet(f"{scratch}/flat"), store, ["station", "date"])
    more = raw.unionByName(
        raw_reports(spark, [("90000100001", "2024-02-03T05:53:00", "FM-15", "7", "60", "0", "10")], fetch_id=2)
    )
    facts = spark.read.parquet(store)
    got = weather.incremental_load(more, catalog, facts, store, "2024-02-10", month_partitions=True)
    assert sorted(r.date for r in got.collect()) == [H(2024, 1, 2, 0), H(2024, 1, 2, 1)]
    assert sorted(d for d in os.listdir(store) if not d.startswith(("_", "."))) == ["month=2024-01-01"]
    stored = spark.read.parquet(store)
    again = weather.incremental_load(more, catalog, stored, store, "2024-02-10", month_partitions=True)
    assert again.count() == 0
    assert spark.read.parquet(store).count() == 6


def test_scan_bounds_of_recent_stations_stay_close(spark, scratch):
    """A station without stored hours is read by id, and doesn't widen the scan for the others."""
    raw_reports(spark, OBSERVATIONS).write.parquet(f"{scratch}/raw")
    rows = [("90000100001", dt.datetime(2023, 12, 31)), ("90000200002", dt.datetime(2000, 1, 1))]
    plan = spark.createDataFrame(rows, "STATION string, _start timestamp_ntz")
    found = weather.reports_in_reach(spark.read.parquet(f"{scratch}/raw"), plan, "2024-01-10")
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    scans = [line for line in found._jdf.queryExecution().toString().splitlines() if "PushedFilters" in line]
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert any("DATE,2023-12-30" in line for line in scans)
    assert any("DATE,1999-12-31" in line and "STATION,90000200002" in line for line in scans)
    assert found.count() == len(OBSERVATIONS)
