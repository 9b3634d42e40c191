"""Weather jobs: normalize raw reports to hourly facts, plan and run incremental loads.

The daily load finds each station's latest stored hour (its mark), requests the
days after it, turns the raw reports into one typed row per station and hour,
holds back each station's last, possibly unfinished, day and appends the new
hours to the fact table under its unique key (station, station_name, date).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxledger.functions.measures import clean_numeric, value_from_clean
from wxledger.functions.times import report_day, report_time
from wxledger.operators.dedup import keep_best, numeric_source_order, text_source_order, trim_last_day
from wxledger.operators.reports import filter_report_types, hourly_reports
from wxledger.plans.catalog import lookup_station_names, name_table, select_stations
from wxledger.schemas import HOURLY_COLUMNS, HOURLY_KEY, MEASURE_TYPES, MEASURES
from wxledger.sinks.tables import KeyConflictError, append_unique, stage, write_run_report
from wxledger.sources.archive import fetch_ranges, parse_answers
from wxledger.sources.ledger import answers, fetch_missing

DEFAULT_START = "2000-01-01"
ARCHIVE_DATASET = "local-climatological-data"
# Stations whose first missing day is this close to the run day are read together.
RECENT_DAYS = 31
# Up to so many others are named in the scan's filter.
LISTED_STATIONS = 1000


def _date(value: str | dt.date) -> Column:
    return F.lit(str(value)).cast("date")


def typed_reports(rows: DataFrame, time_col: str = "hr", fill: float | None = 0.0, strict: bool = False) -> DataFrame:
    """Project raw report rows to the stored names and types, keeping file order columns.

    ``time_col`` becomes the stored ``date``: the rounded hour by default.
    Missing measures become ``fill`` (0; ``None`` keeps them null).  With
    ``strict`` a measure whose cleaned text is still not a number fails the
    job, naming the station and the text; otherwise it becomes null.  Each
    measure's cleaned text is computed once in its own projection and then
    typed, which keeps the generated code small.
    """
    present = [m for m in MEASURES if m in rows.columns]
    cleaned = rows.select(
        F.col("STATION").alias("station"),
        F.col(time_col).alias("date"),
        F.col("REPORT_TYPE").alias("report_type"),
        F.col("SOURCE").alias("source"),
        "fetch_id",
        "seq",
        *[F.col(m).alias(f"_raw_{m}") for m in present],
        *[clean_numeric(m).alias(f"_clean_{m}") for m in present],
    )
    if strict:
        for m in present:
            bad = (F.col(f"_clean_{m}") != "") & F.col(f"_clean_{m}").try_cast("double").isNull()
            message = F.concat(F.lit(f"unparsable {m} for station "), F.col("station"), F.lit(": "), F.col(f"_raw_{m}"))
            cleaned = cleaned.filter(F.when(bad, F.raise_error(message)).otherwise(F.lit(True)))
    return cleaned.select(
        "station",
        "date",
        "report_type",
        "source",
        "fetch_id",
        "seq",
        *[
            value_from_clean(f"_raw_{m}", f"_clean_{m}", whole=MEASURE_TYPES[m] == "bigint", fill=fill).alias(
                m.lower()
            )
            for m in present
        ],
    )


def dedup_hourly(
    rows: DataFrame, station: str = "STATION", source: str = "SOURCE", hour: str = "hr", raw: DataFrame | None = None
) -> DataFrame:
    """One whole row per station and rounded hour.

    Winner: greatest source code compared as text (so 'O' > '7' > '10', null
    lowest), then greatest file id, then latest line.  The size of ``raw``, the
    table the rows come from, sets how many tasks share the work.
    """
    return keep_best(rows, [station, hour], text_source_order(source), raw)


def dedup_exact_time(
    rows: DataFrame, time_col: str = "DATE", station: str = "STATION", source: str = "SOURCE", raw: DataFrame | None = None
) -> DataFrame:
    """One row per station and exact report time, ranking source codes as whole numbers.

    Text that is not a whole number and null rank lowest and equal; ties go
    to the greatest file id, then the latest line.  ``raw`` as for :func:`dedup_hourly`.
    """
    return keep_best(rows, [station, time_col], numeric_source_order(source), raw)


def raw_last_days(rows: DataFrame) -> DataFrame:
    """Per station, the day of its latest rounded hour, from rows before deduplication.

    Deduplication keeps every (station, hour) group, so the maxima are the
    same and need no shuffle of whole rows.
    """
    return rows.groupBy("STATION").agg(F.to_date(F.max("hr")).alias("last_day"))


def normalize_observations(
    raw: DataFrame, catalog: DataFrame, fill: float | None = 0.0, strict: bool = False
) -> DataFrame:
    """Raw reports to one typed hourly row per station and hour, in the stored layout.

    Keeps FM-12/FM-15/FM-16 reports with a valid time, rounds times to the
    hour, keeps the best report per hour, cleans and types its measures and
    names the station from the catalog (failing on an unknown id).  The
    winner depends only on source, file and line, so the measures are typed
    after deduplication: fewer rows to clean, spread over the shuffle's tasks.
    """
    best = dedup_hourly(hourly_reports(raw), raw=raw)
    return lookup_station_names(typed_reports(best, fill=fill, strict=strict), catalog).select(*HOURLY_COLUMNS)


def load_marks(facts: DataFrame) -> DataFrame:
    """Latest stored hour per station, whatever its name."""
    return facts.groupBy("station").agg(F.max("date").alias("mark"))


def plan_incremental_ranges(
    stations: DataFrame,
    facts: DataFrame,
    as_of: str | dt.date,
    default_start: str | dt.date = DEFAULT_START,
    lookback_days: int = 1,
    marks: DataFrame | None = None,
) -> DataFrame:
    """One fetch range per station id: from the day after its mark, less a lookback, to ``as_of``.

    Stations without stored hours start at ``default_start``.  A station listed
    twice gets one range; ranges that would start after ``as_of`` are dropped.
    With ``marks``, as a live store keeps them, ``facts`` isn't read.
    """
    ids = stations.select("station").distinct()
    marks = load_marks(facts) if marks is None else marks
    start = F.coalesce(F.date_add(F.to_date("mark"), 1 - lookback_days), _date(default_start))
    plan = ids.join(marks, "station", "left").select(
        "station", start.alias("start_date"), _date(as_of).alias("end_date")
    )
    return plan.filter(F.col("start_date") <= F.col("end_date"))


def fetch_requests(plan: DataFrame, catalog: DataFrame, base: str) -> DataFrame:
    """Archive request URL and raw file name for every planned station range."""
    measures = "&dataTypes=".join(MEASURES)
    start = F.date_format("start_date", "yyyy-MM-dd")
    end = F.date_format("end_date", "yyyy-MM-dd")
    url = F.concat(
        F.lit(f"{base}?dataset={ARCHIVE_DATASET}&dataTypes={measures}&stations="),
        F.col("station"),
        F.lit("&startDate="),
        start,
        F.lit("&endDate="),
        end,
    )
    named = lookup_station_names(plan, catalog)
    file_name = F.concat_ws("_", F.col("station_name"), start, end)
    return named.select("station", url.alias("url"), F.concat(file_name, F.lit(".csv")).alias("file_name"))


def full_history_rebuild_rows(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """All raw reports normalized to hourly rows, each station's last day held back."""
    rows = hourly_reports(raw)
    kept = trim_last_day(dedup_hourly(rows, raw=raw), "STATION", "hr", last_days=raw_last_days(rows))
    return lookup_station_names(typed_reports(kept), catalog).select(*HOURLY_COLUMNS)


def settled_hours_by_station(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per station: first and last settled hour and the number of settled hours.

    Settled hours are the distinct rounded hours of valid hourly reports,
    without each station's last day.  Only the hour keys are needed, so the
    deduplication is a distinct on (station, hour) with map-side combining.
    """
    hours = hourly_reports(raw).select(F.col("STATION").alias("station"), F.col("hr").alias("date")).distinct()
    kept = trim_last_day(hours, "station", "date")
    per_station = kept.groupBy("station").agg(
        F.min("date").alias("min_date"), F.max("date").alias("max_date"), F.count(F.lit(1)).alias("n_hours")
    )
    return lookup_station_names(per_station, catalog).select(
        "station", "station_name", "min_date", "max_date", "n_hours"
    )


def backfill_range(
    raw: DataFrame,
    catalog: DataFrame,
    start: str | dt.date,
    end: str | dt.date,
    stations: list[str] | None = None,
) -> DataFrame:
    """Typed reports of chosen stations over whole days ``start``..``end``, no rounding.

    One row per station and exact report time, best source read as a whole
    number; ``date`` is the report time itself.  Nothing is trimmed or written.
    """
    rows = filter_report_types(raw)
    if stations:
        rows = rows.filter(F.col("STATION").isin(list(stations)))
    day = report_day("DATE")
    # Valid report times sort as text in time order, so a text range on DATE
    # reaches the Parquet scan; the exact day test follows.
    first, last = str(start), str(dt.date.fromisoformat(str(end)) + dt.timedelta(days=1))
    rows = rows.filter((F.col("DATE") >= first) & (F.col("DATE") < last) & day.between(_date(start), _date(end)))
    best = dedup_exact_time(rows.withColumn("ts", report_time("DATE")), time_col="ts", raw=raw)
    return lookup_station_names(typed_reports(best, time_col="ts"), catalog).select(*HOURLY_COLUMNS)


def load_plan(
    stations: DataFrame,
    facts: DataFrame,
    default_start: str | dt.date = DEFAULT_START,
    marks: DataFrame | None = None,
) -> DataFrame:
    """Per station id, the first hour a load keeps: midnight after its mark's day.

    With ``marks``, as a live store keeps them, ``facts`` isn't read.
    """
    marks = load_marks(facts) if marks is None else marks
    start = F.coalesce(F.date_add(F.to_date("mark"), 1), _date(default_start)).cast("timestamp_ntz")
    plan = stations.select("station").distinct().join(marks, "station", "left")
    return plan.select(F.col("station").alias("STATION"), start.alias("_start"))


def planned_rows(
    raw: DataFrame,
    plan: DataFrame,
    names: DataFrame,
    as_of: str | dt.date,
    lookback_days: int = 1,
) -> DataFrame:
    """The hourly rows a load appends for ``plan``, before the unique-key check.

    Raw reports from ``lookback_days`` before each station's start are read, so
    an hour whose reports straddle midnight is complete; hours from the start
    to the end of ``as_of`` are kept after deduplication, and the station's
    last remaining day is held back.
    """
    end = F.date_add(_date(as_of), 1).cast("timestamp_ntz")
    rows = hourly_reports(raw).join(plan, "STATION", "inner")
    rows = rows.filter(
        (F.col("ts") >= F.col("_start") - F.make_dt_interval(F.lit(lookback_days)))
        & (F.col("hr") >= F.col("_start"))
        & (F.col("hr") < end)
    )
    kept = trim_last_day(dedup_hourly(rows, raw=raw), "STATION", "hr", last_days=raw_last_days(rows))
    return lookup_station_names(typed_reports(kept), None, names=names).select(*HOURLY_COLUMNS)


def reports_in_reach(raw: DataFrame, plan: DataFrame, as_of: str | dt.date, lookback_days: int = 1) -> DataFrame:
    """The raw reports that ``plan`` may need, read with bounds of their own for two groups of stations.

    Stations whose start lies within ``RECENT_DAYS`` of ``as_of`` share a close lower
    bound.  The others, new or far behind, are read from further back, by id where
    they are few.  ``plan`` is read several times, so it should be a written table.
    """
    # Valid report times sort as text in time order, so text bounds on DATE reach the scan.
    end = str(dt.date.fromisoformat(str(as_of)) + dt.timedelta(days=1))
    recent = F.col("_start") >= F.date_sub(_date(as_of), RECENT_DAYS).cast("timestamp_ntz")
    first = F.date_format(F.date_sub(F.min("_start").cast("date"), lookback_days), "yyyy-MM-dd")
    groups = plan.groupBy(recent.alias("recent")).agg(first.alias("first"), F.count("*").alias("stations")).collect()  # at most two rows
    parts = []
    for is_recent, lower, stations in groups:
        own = plan.where(recent == F.lit(is_recent)).select("STATION")
        reports = raw.filter((F.col("DATE") >= lower) & (F.col("DATE") < end))
        if not is_recent and stations <= LISTED_STATIONS:
            reports = reports.filter(F.col("STATION").isin([row[0] for row in own.collect()]))
        parts.append(reports.join(own, "STATION", "left_semi"))
    return reduce(DataFrame.unionByName, parts) if parts else raw.limit(0)


def incremental_rows(
    raw: DataFrame,
    catalog: DataFrame,
    facts: DataFrame,
    as_of: str | dt.date,
    lookback_days: int = 1,
    default_start: str | dt.date = DEFAULT_START,
    pattern: str | None = None,
    ids: list[str] | tuple = (),
    marks: DataFrame | None = None,
) -> DataFrame:
    """The hourly rows a daily load would append, before the unique-key check.

    With ``pattern`` or ``ids`` only the matching catalog stations are loaded,
    else every catalog id.  See :func:`load_plan`, :func:`reports_in_reach` and
    :func:`planned_rows`.
    """
    plan = stage(load_plan(_chosen(catalog, pattern, ids), facts, default_start, marks), "load-plan")
    return planned_rows(reports_in_reach(raw, plan, as_of, lookback_days), plan, name_table(catalog), as_of, lookback_days)


def _chosen(catalog: DataFrame, pattern: str | None, ids: list[str] | tuple) -> DataFrame:
    return select_stations(catalog, pattern, ids) if (pattern or ids) else catalog


def coverage_summary(rows: DataFrame) -> DataFrame:
    """First and last hour per station and name."""
    return rows.groupBy("station", "station_name").agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))


def incremental_load(
    raw: DataFrame,
    catalog: DataFrame,
    facts: DataFrame,
    target: str,
    as_of: str | dt.date,
    lookback_days: int = 1,
    mode: str = "skip",
    report_target: str | None = None,
    default_start: str | dt.date = DEFAULT_START,
    pattern: str | None = None,
    ids: list[str] | tuple = (),
    month_partitions: bool = False,
) -> DataFrame:
    """Run the daily load: plan, read, normalize, hold back, append, report.

    ``facts`` is the fact table's current content and ``target`` the location
    new rows are appended to.  Returns the rows appended.  In ``error`` mode a
    conflicting key fails the run naming the station.  When ``report_target``
    is given the run's coverage summary is published there under ``as_of``.
    With ``month_partitions`` the rows are appended into ``month=`` partitions,
    the layout of a compacted store.
    """
    batch = incremental_rows(raw, catalog, facts, as_of, lookback_days, default_start, pattern, ids)
    partition_by = None
    if month_partitions:
        batch = batch.withColumn("month", F.trunc("date", "month"))
        partition_by = ["month"]
    appended = append_unique(batch, facts, target, HOURLY_KEY, mode=mode, partition_by=partition_by)
    appended = appended.select(*HOURLY_COLUMNS)
    if report_target is not None:
        run_report(appended, as_of, report_target)
    return appended


def fetch_and_load(
    catalog: DataFrame,
    facts: DataFrame,
    target: str,
    as_of: str | dt.date,
    base: str,
    opener: Callable[[str, float], tuple[int, bytes]] | None = None,
    keep_dir: str | None = None,
    lookback_days: int = 1,
    default_start: str | dt.date = DEFAULT_START,
    pattern: str | None = None,
    ids: list[str] | tuple = (),
    ledger: str | None = None,
    **options,
) -> DataFrame:
    """The daily load with its fetch: plan, request, normalize, append; returns the rows appended.

    The missing days of every chosen station (all, without ``pattern`` or ``ids``)
    are requested from the archive at ``base``.  A failed request fails the run,
    naming the station, before anything is appended.  With a ``ledger`` folder the
    answers that did arrive are kept, and a rerun asks only for the others.  Takes
    the other options of :func:`incremental_load`.
    """
    plan = plan_incremental_ranges(_chosen(catalog, pattern, ids), facts, as_of, default_start, lookback_days)
    requests = numbered_requests(plan, catalog, base)
    if ledger is None:
        reports = fetch_ranges(requests, keep_dir, opener, on_error="fail")
    else:
        reports = parse_answers(complete_answers(requests, ledger, opener))
    # Staged, as the load reads the reports several times and parsing takes longest.
    lines = stage(reports.filter(F.col("seq").isNotNull()), "fetched-reports")
    return incremental_load(
        lines, catalog, facts, target, as_of, lookback_days,
        default_start=default_start, pattern=pattern, ids=ids, **options,
    )


def numbered_requests(plan: DataFrame, catalog: DataFrame, base: str) -> DataFrame:
    """The plan's archive requests with a fetch_id; one request a station, so its id names the request."""
    return fetch_requests(plan, catalog, base).withColumn("fetch_id", F.xxhash64("station"))


def complete_answers(requests: DataFrame, ledger: str, opener: Callable[[str, float], tuple[int, bytes]] | None = None) -> DataFrame:
    """The answers to all requests, asking only for those the ledger lacks; fails naming stations that still have none."""
    failed = [row[0] for row in fetch_missing(requests, ledger, opener).select("station").orderBy("station").limit(10).collect()]
    if failed:
        raise RuntimeError(f"archive requests failed for stations {', '.join(failed)}; a rerun asks only for what is missing")
    return answers(requests.sparkSession, ledger).join(requests.select("url"), "url", "left_semi")


def run_report(appended: DataFrame, as_of: str | dt.date, target: str | None = None) -> DataFrame:
    """Coverage of one load run under its run date; published to ``target`` when given."""
    report = coverage_summary(appended).select(
        _date(as_of).alias("run_date"), "station", "station_name", "min_date", "max_date"
    )
    if target is None:
        return report
    published = write_run_report(report, target, str(as_of))
    return published.filter(F.col("run_date") == _date(as_of)).select(
        "run_date", "station", "station_name", "min_date", "max_date"
    )


__all__ = [
    "KeyConflictError",
    "backfill_range",
    "coverage_summary",
    "dedup_exact_time",
    "dedup_hourly",
    "fetch_and_load",
    "fetch_requests",
    "full_history_rebuild_rows",
    "incremental_load",
    "incremental_rows",
    "load_plan",
    "planned_rows",
    "raw_last_days",
    "load_marks",
    "normalize_observations",
    "plan_incremental_ranges",
    "run_report",
    "settled_hours_by_station",
]
