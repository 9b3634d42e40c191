"""Global ranking, audits and approximate statistics against brute force."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import OBSERVATIONS, raw_reports
from wxledger.operators.ordering import global_rank
from wxledger.plans import audits
from wxledger.schemas import HOURLY_SCHEMA

H = dt.datetime


def test_global_rank_matches_row_number(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 37).alias("a"), F.when(F.col("id") % 11 == 0, None).otherwise(F.col("id") % 5).alias("b"), "id"
    ).repartition(7)
    order = [F.col("a").asc(), F.col("b").asc_nulls_first(), F.col("id").asc()]
    got = {r.id: r.rank_no for r in global_rank(df, order).collect()}
    expected = {r.id: r.rn for r in df.withColumn("rn", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == expected


def facts(spark, rows):
    full = []
    for station, name, date in rows:
        vals = {f.name: (0.0 if f.dataType.typeName() == "double" else 0) for f in HOURLY_SCHEMA.fields}
        vals.update(station=station, station_name=name, date=date, report_type="FM-15", source="7")
        full.append(tuple(vals[f.name] for f in HOURLY_SCHEMA.fields))
    return spark.createDataFrame(full, HOURLY_SCHEMA)


def test_hourly_gap_report_matches_brute_force(spark):
    present = [H(2024, 1, 1, 22), H(2024, 1, 2, 1), H(2024, 1, 2, 2), H(2024, 1, 4, 0)]
    stored = facts(spark, [("s", "A", d) for d in present] + [("s", "B", H(2024, 1, 2, 3))])
    got = {(r.day, r.missing_hours) for r in audits.hourly_gap_report(stored).collect()}
    have = set(present) | {H(2024, 1, 2, 3)}
    expected = {}
    t = H(2024, 1, 1, 22)
    while t <= H(2024, 1, 4, 0):
        if t not in have:
            expected[t.date()] = expected.get(t.date(), 0) + 1
        t += dt.timedelta(hours=1)
    assert got == set(expected.items())


def test_store_key_audit(spark, tmp_path):
    from helpers import station_lines
    from wxledger.sources.station_list import parse_station_list

    cat = parse_station_list(station_lines(spark))
    stored = facts(
        spark,
        [
            ("90000100001", "HOUSTON NORTH FIELD", H(2024, 1, 1, 0)),
            ("90000100001", "HOUSTON NORTH FIELD", H(2024, 1, 1, 0)),
            ("90000100001", "OTHER", H(2024, 1, 1, 1, 30)),
            ("99999999999", "NOBODY", H(2024, 1, 1, 0)),
        ],
    )
    got = sorted(tuple(r) for r in audits.store_key_audit(stored, cat).collect())
    assert got == [
        ("duplicate_key", "90000100001", 1),
        ("name_differs", "90000100001", 1),
        ("not_on_hour", "90000100001", 1),
        ("unknown_station", "99999999999", 1),
    ]


def test_measure_profile_categories_sum(spark):
    raw = raw_reports(spark, OBSERVATIONS)
    for r in audits.measure_flag_profile(raw).collect():
        assert r.n_null + r.n_blank + r.n_numeric + r.n_suspect + r.n_trace + r.n_variable + r.n_other == r.n_rows
        if r.measure == "HourlyWindDirection":
            assert (r.n_variable, r.n_numeric, r.n_null) == (1, 8, 1)


def test_approx_coverage_is_exact_for_small_counts(spark):
    rows = [("s1", f"2024-01-{d:02d}T{h:02d}:53:00", "FM-15", "7", "1", None, None) for d in range(1, 5) for h in range(23)]
    raw = raw_reports(spark, rows)
    got = audits.approx_station_hour_coverage(raw).first()
    exact = raw.select(F.col("DATE")).distinct().count()
    assert got.approx_hours == exact


def test_approx_quantiles_within_rank_error(spark):
    rows = [("s", H(2024, 1, 1) + dt.timedelta(hours=i), v) for i, v in enumerate([5, 1, 9, 3, 7, 2, 8, 6, 4, 10])]
    df = spark.createDataFrame(rows, "station string, date timestamp_ntz, hourlydrybulbtemperature bigint")
    got = audits.approx_measure_quantiles(df).first()
    assert (got.n, got.p50, got.p95) == (10, 5.0, 10.0)


@pytest.mark.parametrize("top", [3])
def test_busiest_station_hours(spark, top):
    raw = raw_reports(spark, OBSERVATIONS)
    got = audits.busiest_station_hours(raw, top).collect()
    assert [r.rank_no for r in got] == [1, 2, 3]
    assert [r.n_reports for r in got] == sorted([r.n_reports for r in got], reverse=True)


def test_approx_jobs_meet_their_error_bounds(spark, data_root):
    import math

    from wxledger import jobs
    from wxledger.operators.reports import hourly_reports
    from wxledger.sources.tables import read_table

    folder = f"{data_root}/sf0.01"
    raw = read_table(spark, folder, "obs_raw")
    exact = dict(hourly_reports(raw).groupBy("STATION").agg(F.countDistinct("hr")).collect())
    for r in jobs.approx_station_hour_coverage(spark, folder).collect():
        n = exact[r.STATION]
        assert r.approx_hours == n if n <= 100 else abs(r.approx_hours - n) <= 0.05 * n

    hourly = jobs.normalize_observations(spark, folder)
    groups = {}
    for r in hourly.select("station", F.trunc("date", "month").alias("m"), "hourlydrybulbtemperature").collect():
        groups.setdefault((r.station, r.m), []).append(r.hourlydrybulbtemperature)
    for r in jobs.approx_measure_quantiles(spark, folder).collect():
        values = sorted(groups[(r.station, r.month)])
        assert r.n == len(values)
        slack = max(1, 0.01 * len(values))
        for q, est in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= slack
