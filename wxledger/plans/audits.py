"""Audits and monitoring over raw reports, fetches and the stored hourly table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxledger.functions.measures import clean_numeric, measure_flag_kind, measure_value, whole_number
from wxledger.functions.times import hour_index, is_report_time, report_time, round_to_hour
from wxledger.operators.ordering import global_rank
from wxledger.operators.reports import hourly_reports
from wxledger.plans.catalog import station_names
from wxledger.plans.weather import load_marks
from wxledger.schemas import MEASURE_TYPES, MEASURES

FLAG_KINDS = ["null", "blank", "numeric", "suspect", "trace", "variable", "other"]


def _date(value: str | dt.date):
    return F.lit(str(value)).cast("date")


def station_load_lag(catalog: DataFrame, facts: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Per catalog id: latest stored hour (any name) and days from its day to ``as_of``."""
    ids = catalog.select("station").distinct()
    marks = load_marks(facts)
    return ids.join(marks, "station", "left").select(
        "station", "mark", F.datediff(_date(as_of), F.to_date("mark")).cast("int").alias("lag_days")
    )


def fetch_failure_report(fetches: DataFrame, raw: DataFrame) -> DataFrame:
    """Per station: requests, failures, empty answers and the last failure time."""
    delivered = raw.groupBy("fetch_id").agg(F.lit(True).alias("_has_rows"))
    joined = fetches.join(delivered, "fetch_id", "left")
    failed = F.col("status") != 200
    return joined.groupBy("station").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(failed, 1)).alias("n_failed"),
        F.count(F.when(~failed & F.col("_has_rows").isNull(), 1)).alias("n_empty"),
        F.max(F.when(failed, F.col("requested_at"))).cast("timestamp_ntz").alias("last_failure"),
    )


def late_report_audit(raw: DataFrame, facts: DataFrame) -> DataFrame:
    """Raw reports on or before their station's last stored day, which a daily load never requests.

    ``late_rows`` counts such rows (repeats included); ``unstored_hours``
    counts their distinct rounded hours the store lacks under every name.
    The raw reports are read once: late rows are counted per station and
    hour (combined map-side), and those hours are matched once against the
    stored hours.
    """
    marks = load_marks(facts).withColumnRenamed("station", "STATION")
    rows = hourly_reports(raw).select("STATION", F.col("hr").alias("date")).join(marks, "STATION", "inner")
    per_hour = (
        rows.filter(F.to_date("date") <= F.to_date("mark"))
        .groupBy("STATION", "mark", "date")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    stored = facts.select(F.col("station").alias("STATION"), "date").distinct().withColumn("_stored", F.lit(True))
    flagged = per_hour.join(stored, ["STATION", "date"], "left")
    return flagged.groupBy("STATION", "mark").agg(
        F.sum("_n").alias("late_rows"),
        F.count(F.when(F.col("_stored").isNull(), 1)).alias("unstored_hours"),
    ).select(F.col("STATION").alias("station"), "mark", "late_rows", "unstored_hours")


def store_key_audit(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Checks of the stored hourly table per station, one row per failing check.

    duplicate_key: rows sharing (station, station_name, date) beyond the first;
    not_on_hour: times with minutes or seconds; unknown_station: ids missing
    from the catalog; name_differs: names other than the id's first catalog name.
    """
    names = station_names(catalog).withColumn("_known", F.lit(True))
    keyed = facts.select("station", "station_name", "date").join(names.withColumnRenamed("station_name", "_first"), "station", "left")
    per_station = keyed.groupBy("station").agg(
        F.count(F.when((F.minute("date") != 0) | (F.second("date") != 0), 1)).alias("not_on_hour"),
        F.count(F.when(F.col("_known").isNull(), 1)).alias("unknown_station"),
        F.count(F.when(F.col("_known") & ~F.col("station_name").eqNullSafe(F.col("_first")), 1)).alias("name_differs"),
    )
    dups = (
        facts.groupBy("station", "station_name", "date")
        .agg((F.count(F.lit(1)) - 1).alias("_extra"))
        .groupBy("station")
        .agg(F.sum("_extra").alias("duplicate_key"))
    )
    checks = per_station.join(dups, "station", "left")
    stacked = checks.select(
        "station",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("check"), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("n_rows"))
                    for c in ["duplicate_key", "not_on_hour", "unknown_station", "name_differs"]
                ]
            )
        ).alias("c"),
    )
    return stacked.select(F.col("c.check").alias("check"), "station", F.col("c.n_rows").alias("n_rows")).filter(
        F.col("n_rows") > 0
    )


def hourly_gap_report(facts: DataFrame) -> DataFrame:
    """Whole hours missing between each station's first and last stored hour, per day.

    Works on hour numbers: per (station, day) the stored whole hours are
    counted, and each day of the station's span is compared with the hours it
    should hold.  No window over a whole station is needed, so a station with
    a long history does not end up in one task.
    """
    h = facts.select("station", "date").withColumn("_h", hour_index("date"))
    on_hour = (F.minute("date") == 0) & (F.second("date") == 0)
    present = (
        h.filter(on_hour)
        .select("station", "_h")
        .distinct()
        .groupBy("station", F.floor(F.col("_h") / 24).alias("_d"))
        .agg(F.count(F.lit(1)).alias("_present"))
    )
    first_h = F.min(F.col("_h") + F.when(on_hour, 0).otherwise(1))
    spans = h.groupBy("station").agg(first_h.alias("_first"), F.max("_h").alias("_last"))
    days = spans.filter(F.col("_first") <= F.col("_last")).select(
        "station",
        "_first",
        "_last",
        F.explode(F.sequence(F.floor(F.col("_first") / 24), F.floor(F.col("_last") / 24))).alias("_d"),
    )
    lo = F.greatest(F.col("_first"), F.col("_d") * 24)
    hi = F.least(F.col("_last"), F.col("_d") * 24 + 23)
    expected = days.withColumn("_expected", hi - lo + 1)
    gaps = expected.join(present, ["station", "_d"], "left").withColumn(
        "missing_hours", (F.col("_expected") - F.coalesce("_present", F.lit(0))).cast("int")
    )
    return gaps.filter(F.col("missing_hours") > 0).select(
        "station", F.date_add(F.lit("1970-01-01").cast("date"), F.col("_d").cast("int")).alias("day"), "missing_hours"
    )


def renamed_station_hours(facts: DataFrame) -> DataFrame:
    """Station hours stored under two or more names, which the unique key allows."""
    return (
        facts.groupBy("station", "date")
        .agg(F.countDistinct("station_name").alias("n_names"))
        .filter(F.col("n_names") >= 2)
    )


def measure_flag_profile(raw: DataFrame) -> DataFrame:
    """Kinds of text in each raw measure column, over all rows.

    Each cell is classified once; one pass then computes all 14 x 7
    conditional counts as a single global aggregate (partial counts per
    task), and the one-row result is unpivoted.
    """
    kinds = raw.select(*[measure_flag_kind(m).alias(f"_k_{m}") for m in MEASURES])
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for m in MEASURES:
        aggs += [F.count(F.when(F.col(f"_k_{m}") == k, 1)).alias(f"{m}__{k}") for k in FLAG_KINDS]
    wide = kinds.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(m).alias("measure"),
                    F.col("n_rows").alias("n_rows"),
                    *[F.col(f"{m}__{k}").alias(f"n_{k}") for k in FLAG_KINDS],
                )
                for m in MEASURES
            ]
        )
    )
    return wide.select(rows.alias("r")).select("r.*")


def _measure_pairs(raw: DataFrame, keep_null: bool) -> DataFrame:
    """Distinct (measure, raw text) pairs over the 14 measure columns.

    One scan unpivots the measure columns and one aggregation makes the pairs
    distinct, combining map-side, so the shuffle carries distinct texts only.
    """
    pairs = raw.select(
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("raw")) for m in MEASURES])).alias("p")
    ).select("p.measure", "p.raw")
    if not keep_null:
        pairs = pairs.filter(F.col("raw").isNotNull())
    return pairs.distinct()


def clean_numeric_pairs(raw: DataFrame) -> DataFrame:
    """Every distinct non-null raw measure text with its cleaned text."""
    return _measure_pairs(raw, keep_null=False).withColumn("cleaned", clean_numeric("raw"))


def fill_and_cast_pairs(raw: DataFrame) -> DataFrame:
    """Every distinct raw measure text (null included) with its typed value as DOUBLE."""
    pairs = _measure_pairs(raw, keep_null=True)
    whole = F.col("measure").isin([m for m, t in MEASURE_TYPES.items() if t == "bigint"])
    number = measure_value("raw", whole=False)
    # Truncated as a double, since a number may be longer than BIGINT holds.
    value = F.when(whole, number - number % 1).otherwise(number)
    return pairs.withColumn("value", value)


def rounded_report_times(raw: DataFrame) -> DataFrame:
    """Every distinct valid report time text with its nearest hour."""
    texts = raw.select("DATE").distinct().filter(is_report_time("DATE"))
    return texts.withColumn("rounded", round_to_hour("DATE"))


def split_report_times(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (valid rows with parsed ``ts``, quarantined rows with an invalid time)."""
    valid = is_report_time("DATE")
    good = raw.filter(valid).withColumn("ts", report_time("DATE"))
    bad = raw.filter(~valid).select("fetch_id", "seq", "STATION", "DATE")
    return good, bad


def last_day_per_station(raw: DataFrame) -> DataFrame:
    """Calendar day of each station's latest rounded hourly report."""
    return hourly_reports(raw).groupBy("STATION").agg(F.to_date(F.max("hr")).alias("last_day"))


def approx_station_hour_coverage(raw: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct reported hours per station with mergeable HLL sketches.

    Small counts are exact (the sketch keeps exact coupons while small); with
    ``lg_k`` 14 the relative standard error is about 0.8 %.
    """
    hours = hourly_reports(raw).select("STATION", hour_index("hr").alias("_h"))
    return hours.groupBy("STATION").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("_h", lg_k)).cast("bigint").alias("approx_hours")
    )


def approx_measure_quantiles(hourly: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of dry-bulb temperature per station and month."""
    grouped = hourly.groupBy("station", F.trunc("date", "month").alias("month"))
    q = F.percentile_approx("hourlydrybulbtemperature", [0.5, 0.95], accuracy)
    return grouped.agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "station",
        "month",
        "n",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p95"),
    )


def busiest_station_hours(raw: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` station-hours with the most hourly reports, ranked."""
    counts = (
        hourly_reports(raw)
        .groupBy("STATION", F.col("hr").alias("date"))
        .agg(F.count(F.lit(1)).alias("n_reports"))
    )
    order = [F.col("n_reports").desc(), F.col("STATION").asc(), F.col("date").asc()]
    best = counts.orderBy(*order).limit(top)
    return best.withColumn("rank_no", F.row_number().over(Window.orderBy(*order)).cast("int"))


def sort_by_time_source(raw: DataFrame) -> DataFrame:
    """Rank valid reports by time, then source as text (nulls first), then file and line."""
    rows = raw.filter(is_report_time("DATE")).select("fetch_id", "seq", "SOURCE", report_time("DATE").alias("ts"))
    order = [F.col("ts").asc(), F.col("SOURCE").asc_nulls_first(), F.col("fetch_id").asc(), F.col("seq").asc()]
    return global_rank(rows, order).select("fetch_id", "seq", "rank_no")


def sort_by_source(raw: DataFrame) -> DataFrame:
    """Rank all reports by source read as a whole number (null and text first), then file and line."""
    rows = raw.select("fetch_id", "seq", whole_number("SOURCE").alias("_src"))
    order = [F.col("_src").asc_nulls_first(), F.col("fetch_id").asc(), F.col("seq").asc()]
    return global_rank(rows, order).select("fetch_id", "seq", "rank_no")


def station_month_summary(facts: DataFrame) -> DataFrame:
    """Monthly rollup of the stored hourly table per station (names merged).

    Hours present, dry-bulb minimum, maximum and mean, and total
    precipitation, from one hour per station and date (the smallest name's
    row when an hour is stored under several names).  A partial aggregate
    first collapses names per hour, then a second one rolls hours into months.
    """
    hours = facts.groupBy("station", "date").agg(
        F.min_by(
            F.struct(F.col("hourlydrybulbtemperature").alias("t"), F.col("hourlyprecipitation").alias("p")),
            "station_name",
        ).alias("h")
    )
    return hours.groupBy("station", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.min("h.t").alias("min_drybulb"),
        F.max("h.t").alias("max_drybulb"),
        F.avg("h.t").alias("mean_drybulb"),
        F.sum("h.p").alias("precipitation"),
    )
