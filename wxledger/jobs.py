"""Ready-to-run jobs over a folder of stored tables.

Each job takes a SparkSession and the folder that holds the tables
(``station_lines``, ``fetches``, ``obs_raw``, ``hrly_wx``, ``landed_files``,
``meter_reads``, each as ``<name>.parquet``), applies the library with its
default parameters and returns the result DataFrame.  Jobs that write tables
put them in a new folder under ``spark.checkpoint.dir``; the stored input
tables are only read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxledger.config import run_path
from wxledger.operators.reports import filter_report_types as _filter_report_types
from wxledger.operators.dedup import trim_last_day as _trim_last_day
from wxledger.operators.reports import hourly_reports
from wxledger.plans import audits, catalog, meters, upkeep, weather
from wxledger.schemas import HOURLY_COLUMNS, HOURLY_KEY
from wxledger.sinks.store import LiveStore
from wxledger.sinks.tables import append_unique, compact_table, write_unique_table
from wxledger.sources.station_list import parse_station_list as _parse_station_list
from wxledger.sources.tables import read_table

# Run day of the default daily load.
RUN_DAY = "2024-03-15"
# Archive endpoint of the observation service.
ARCHIVE_BASE = "https://www.ncei.noaa.gov/access/services/data/v1"
# Default range of the ad-hoc backfill.
BACKFILL_START = "2023-01-01"
BACKFILL_END = "2024-03-15"
# Months of the chunked backfill, first and last.
CHUNK_FIRST_MONTH = "2023-01-01"
CHUNK_LAST_MONTH = "2024-02-01"
# Run days of the replayed daily load and the hour each day's data is cut at.
REPLAY_DAYS = ["2024-03-10", "2024-03-11", "2024-03-12", "2024-03-13", "2024-03-14", "2024-03-15"]
REPLAY_CUTOFF = "T10:00:00"


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    return _parse_station_list(_t(spark, folder, "station_lines"))


# Catalog


def parse_station_list(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows parsed from the raw station list lines."""
    return _catalog(spark, folder)


def select_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows whose name contains HOUSTON (case-sensitive)."""
    return catalog.select_stations(_catalog(spark, folder), catalog.DEFAULT_PATTERN, ())


def station_name_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog name of every station id seen in raw reports; fails on an unknown id."""
    ids = _t(spark, folder, "obs_raw").select(F.col("STATION").alias("station")).distinct()
    return catalog.lookup_station_names(ids, _catalog(spark, folder)).select("station", "station_name")


def duplicate_station_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Station ids listed on more than one line."""
    return catalog.duplicate_station_ids(_catalog(spark, folder))


def station_catalog_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the catalog in a new location, then show that a second run reuses it."""
    location = run_path(spark, "stations")
    lines = _t(spark, folder, "station_lines")
    catalog.load_or_bootstrap_catalog(spark, location, lines)
    return catalog.load_or_bootstrap_catalog(spark, location, lines)


# Planning


def load_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Latest stored hour per station."""
    return weather.load_marks(_t(spark, folder, "hrly_wx"))


def plan_incremental_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch range per catalog id for the run day, one day of lookback."""
    return weather.plan_incremental_ranges(_catalog(spark, folder), _t(spark, folder, "hrly_wx"), RUN_DAY)


def fetch_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Archive request URL and raw file name per planned range."""
    cat = _catalog(spark, folder)
    plan = weather.plan_incremental_ranges(cat, _t(spark, folder, "hrly_wx"), RUN_DAY)
    return weather.fetch_requests(plan, cat, ARCHIVE_BASE)


def station_load_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Days each catalog station's stored data is behind the run day."""
    return audits.station_load_lag(_catalog(spark, folder), _t(spark, folder, "hrly_wx"), RUN_DAY)


def fetch_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Archive request outcomes per station."""
    return audits.fetch_failure_report(_t(spark, folder, "fetches"), _t(spark, folder, "obs_raw"))


def late_report_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Raw reports a daily load can never store."""
    return audits.late_report_audit(_t(spark, folder, "obs_raw"), _t(spark, folder, "hrly_wx"))


# Cleaning


def filter_report_types(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows of routine, special and synoptic reports."""
    return _filter_report_types(_t(spark, folder, "obs_raw"))


def clean_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw measure texts with their cleaned text."""
    return audits.clean_numeric_pairs(_t(spark, folder, "obs_raw"))


def fill_and_cast_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw measure texts with their typed value."""
    return audits.fill_and_cast_pairs(_t(spark, folder, "obs_raw"))


def round_to_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid report times with their nearest hour."""
    return audits.rounded_report_times(_t(spark, folder, "obs_raw"))


def parse_observation_time(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rows whose report time is not a real time; stored in a side table."""
    _, bad = audits.split_report_times(_t(spark, folder, "obs_raw"))
    location = run_path(spark, "time_quarantine")
    bad.write.parquet(location)
    return spark.read.parquet(location)


def _dedup_hourly(spark: SparkSession, folder: str) -> DataFrame:
    rows = hourly_reports(_t(spark, folder, "obs_raw"))
    return weather.dedup_hourly(rows).select("STATION", F.col("hr").alias("date"), "fetch_id", "seq", "SOURCE")


def dedup_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Best report per station and rounded hour."""
    return _dedup_hourly(spark, folder)


def dedup_exact_time(spark: SparkSession, folder: str) -> DataFrame:
    """Best report per station and exact report time, sources ranked as numbers."""
    rows = hourly_reports(_t(spark, folder, "obs_raw"))
    return weather.dedup_exact_time(rows).select("STATION", "DATE", "fetch_id", "seq", "SOURCE")


def trim_last_day(spark: SparkSession, folder: str) -> DataFrame:
    """Best hourly reports without each station's last day."""
    rows = hourly_reports(_t(spark, folder, "obs_raw"))
    kept = _trim_last_day(weather.dedup_hourly(rows), "STATION", "hr", last_days=weather.raw_last_days(rows))
    return kept.select("STATION", F.col("hr").alias("date"), "fetch_id", "seq", "SOURCE")


def last_day_per_station(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar day of each station's latest rounded report."""
    return audits.last_day_per_station(_t(spark, folder, "obs_raw"))


def normalize_observations(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per station and hour."""
    return weather.normalize_observations(_t(spark, folder, "obs_raw"), _catalog(spark, folder))


def sort_by_time_source(spark: SparkSession, folder: str) -> DataFrame:
    """Raw reports ranked by time then source text."""
    return audits.sort_by_time_source(_t(spark, folder, "obs_raw"))


def sort_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Raw reports ranked by numeric source."""
    return audits.sort_by_source(_t(spark, folder, "obs_raw"))


def measure_flag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Kinds of dirty text per raw measure column."""
    return audits.measure_flag_profile(_t(spark, folder, "obs_raw"))


# Stored table


def coverage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """First and last stored hour per station and name."""
    return weather.coverage_summary(_t(spark, folder, "hrly_wx"))


def store_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Key, time, station and name checks of the stored table."""
    return audits.store_key_audit(_t(spark, folder, "hrly_wx"), _catalog(spark, folder))


def hourly_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing stored hours per station and day."""
    return audits.hourly_gap_report(_t(spark, folder, "hrly_wx"))


def renamed_station_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours stored under several names of one station."""
    return audits.renamed_station_hours(_t(spark, folder, "hrly_wx"))


def station_month_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly hours present, dry-bulb range and mean, and precipitation per station."""
    return audits.station_month_summary(_t(spark, folder, "hrly_wx"))


def compact_hourly_store(spark: SparkSession, folder: str) -> DataFrame:
    """Stored table rewritten into sorted month partitions at a new location."""
    target = run_path(spark, "hrly_wx_compacted")
    compacted = compact_table(_t(spark, folder, "hrly_wx"), target, ["station", "date"])
    return compacted.select(*HOURLY_COLUMNS)


# Loads


def full_history_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly table rebuilt from all raw reports, written to a new location under its key."""
    rows = weather.full_history_rebuild_rows(_t(spark, folder, "obs_raw"), _catalog(spark, folder))
    target = run_path(spark, "hrly_wx_rebuilt")
    return write_unique_table(rows, target, HOURLY_KEY).select(*HOURLY_COLUMNS)


def append_unique_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuilt rows appended to a copy-free view of the store in skip mode."""
    rows = weather.full_history_rebuild_rows(_t(spark, folder, "obs_raw"), _catalog(spark, folder))
    target = run_path(spark, "hrly_wx_appended")
    return append_unique(rows, _t(spark, folder, "hrly_wx"), target, HOURLY_KEY, mode="skip").select(*HOURLY_COLUMNS)


def incremental_weather_load(
    spark: SparkSession, folder: str, run_day: str = RUN_DAY, store: str | None = None
) -> DataFrame:
    """The daily load for the run day; returns the appended rows and publishes a run report.

    With ``store`` the load extends and compacts the live store there, which
    starts with the rows of the stored table.
    """
    if store is not None:
        return upkeep.load_day(_t(spark, folder, "obs_raw"), _catalog(spark, folder), _store(spark, folder, store), run_day)
    facts = _t(spark, folder, "hrly_wx")
    root = run_path(spark, "daily_load")
    return weather.incremental_load(
        _t(spark, folder, "obs_raw"),
        _catalog(spark, folder),
        facts,
        target=f"{root}/hrly_wx_new",
        as_of=run_day,
        report_target=f"{root}/run_reports",
    )


def _store(spark: SparkSession, folder: str, location: str) -> LiveStore:
    """The live store there, which starts with the rows of the stored table."""
    store = LiveStore(spark, location)
    if not store.version:
        store.replace_months(_t(spark, folder, "hrly_wx"))
    return store


def daily_fetch(
    spark: SparkSession,
    folder: str,
    run_day: str | None = None,
    store: str | None = None,
    ids: list[str] | tuple = (),
    pattern: str | None = catalog.DEFAULT_PATTERN,
) -> DataFrame:
    """The daily job with its fetch: ask the archive for the chosen stations' missing days and extend the live store.

    Stations are those with a listed id, else those whose name matches ``pattern``;
    the run day is today by default.
    """
    day = run_day or dt.date.today().isoformat()
    live = _store(spark, folder, store or run_path(spark, "live_store"))
    return upkeep.fetch_day(_catalog(spark, folder), live, day, ARCHIVE_BASE, ids=ids, pattern=None if ids else pattern)


def stored_hour_revision(spark: SparkSession, folder: str) -> DataFrame:
    """Stored hours as they stand after reports that the archive corrected or delivered later."""
    store = _store(spark, folder, run_path(spark, "live_store"))
    return upkeep.revise_store(_t(spark, folder, "obs_raw"), _catalog(spark, folder), store)


def daily_store_run(spark: SparkSession, folder: str) -> DataFrame:
    """A live store after the daily loads of two days, each seeing the reports of its morning."""
    store = _store(spark, folder, run_path(spark, "live_store"))
    for day in REPLAY_DAYS[-2:]:
        seen = _t(spark, folder, "obs_raw").filter(F.col("DATE") < f"{day}{REPLAY_CUTOFF}")
        upkeep.load_day(seen, _catalog(spark, folder), store, day)
    return store.read().select(*HOURLY_COLUMNS)


def station_rename_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table with each hour once, under its station's catalog name, at a new location."""
    rows = upkeep.merge_renamed_stations(_t(spark, folder, "hrly_wx"), _catalog(spark, folder))
    return write_unique_table(rows, run_path(spark, "hrly_wx_merged"), ["station", "date"])


def stored_gap_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Rows appended for hours missing inside the stored history."""
    facts = _t(spark, folder, "hrly_wx")
    rows = upkeep.missing_hour_rows(_t(spark, folder, "obs_raw"), _catalog(spark, folder), facts)
    return append_unique(rows, facts, run_path(spark, "hrly_wx_repaired"), HOURLY_KEY, mode="skip")


def weather_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage report of the run day's load, as published."""
    facts = _t(spark, folder, "hrly_wx")
    root = run_path(spark, "run_report")
    appended = weather.incremental_load(
        _t(spark, folder, "obs_raw"), _catalog(spark, folder), facts, target=f"{root}/hrly_wx_new", as_of=RUN_DAY
    )
    return weather.run_report(appended, RUN_DAY, f"{root}/run_reports")


def weather_backfill_range(spark: SparkSession, folder: str) -> DataFrame:
    """Typed reports of every station over the default backfill days, exact times."""
    return weather.backfill_range(_t(spark, folder, "obs_raw"), _catalog(spark, folder), BACKFILL_START, BACKFILL_END)


def backfill_month_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """The backfill run in month chunks with recorded progress."""
    from wxledger.plans.backfill import backfill_in_month_chunks, month_starts

    months = month_starts(CHUNK_FIRST_MONTH, CHUNK_LAST_MONTH)
    root = run_path(spark, "backfill")
    return backfill_in_month_chunks(
        _t(spark, folder, "obs_raw"), _catalog(spark, folder), months, f"{root}/rows", f"{root}/progress"
    )


def daily_load_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The daily load replayed over several run days, each from the previous run's table."""
    from wxledger.plans.backfill import replay_daily_loads

    root = run_path(spark, "replay")
    return replay_daily_loads(
        _t(spark, folder, "obs_raw"),
        _catalog(spark, folder),
        _t(spark, folder, "hrly_wx"),
        [dt.date.fromisoformat(d) for d in REPLAY_DAYS],
        f"{root}/appended",
        cutoff=REPLAY_CUTOFF,
    )


def settled_hours_by_station(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: first and last settled hour and number of settled hours."""
    return weather.settled_hours_by_station(_t(spark, folder, "obs_raw"), _catalog(spark, folder))


# Approximate and ranked views


def approx_station_hour_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct reported hours per station."""
    return audits.approx_station_hour_coverage(_t(spark, folder, "obs_raw"))


def approx_measure_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate dry-bulb median and 95th percentile per station and month."""
    hourly = weather.normalize_observations(_t(spark, folder, "obs_raw"), _catalog(spark, folder))
    return audits.approx_measure_quantiles(hourly)


def busiest_station_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 station-hours by report count."""
    return audits.busiest_station_hours(_t(spark, folder, "obs_raw"))


# Meters


def latest_landed_month(spark: SparkSession, folder: str) -> DataFrame:
    """Latest landed month per meter."""
    return meters.latest_landed_month(_t(spark, folder, "landed_files"))


def meter_month_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Complete months still to download per meter on the run day."""
    return meters.meter_month_plan(_t(spark, folder, "landed_files"), RUN_DAY)


def meter_interval_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Typed interval rows written into month partitions at a new location."""
    target = run_path(spark, "meter_intervals")
    return meters.land_intervals(_t(spark, folder, "meter_reads"), target)


def meter_folder_landing(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Interval rows of a download folder (``<meter>/<yyyyMMdd>.csv``), landed into month partitions at ``store``."""
    return meters.land_folder(spark, folder, store or run_path(spark, "meter_intervals"))


def meter_read_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Interval rows quarantined with a reason, written to a quarantine table."""
    bad = meters.validate_reads(_t(spark, folder, "meter_reads"))
    target = run_path(spark, "meter_quarantine")
    bad.write.parquet(target)
    return spark.read.parquet(target)


def meter_month_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Energy drawn and returned per meter and month, with counts of estimated and rejected rows."""
    return meters.month_usage(_t(spark, folder, "meter_reads"))


def meter_weather_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly meter energy beside the station that covers the landed months best."""
    intervals = meters.typed_intervals(_t(spark, folder, "meter_reads"))
    stored = [_t(spark, folder, name) for name in ("hrly_wx", "hrly_wx_history")]
    return meters.meter_weather_overlap(intervals, _t(spark, folder, "landed_files"), *stored)


def weather_adjusted_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly energy per meter beside what cold and hot days explain of it."""
    tables = [_t(spark, folder, name) for name in ("meter_reads", "landed_files", "hrly_wx", "hrly_wx_history")]
    return meters.weather_adjusted_usage(*tables)


def meter_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing or incomplete months per meter."""
    return meters.meter_gap_report(_t(spark, folder, "landed_files"), _t(spark, folder, "meter_reads"))


def _meter_weather(spark: SparkSession, folder: str) -> DataFrame:
    intervals = meters.typed_intervals(_t(spark, folder, "meter_reads"))
    return meters.meter_weather_hourly(intervals, _t(spark, folder, "hrly_wx"))


def meter_weather_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly meter energy beside the busiest station's dry-bulb temperature."""
    return _meter_weather(spark, folder)


def usage_temperature_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Per meter straight-line fit of hourly energy on temperature."""
    return meters.usage_temperature_fit(_meter_weather(spark, folder))
