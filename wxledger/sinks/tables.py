"""Writing tables: appends under a unique key, month partitions, compaction, reports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxledger.config import run_path
from wxledger.sources.tables import path_exists, rename_path


class KeyConflictError(RuntimeError):
    """A batch row collides with a stored key, or repeats a key within the batch."""


# Parquet write option: rows that a task holds at once when it writes or reads the table.
ROWS_AT_ONCE = "parquet.block.row.count.limit"


def stage(df: DataFrame, name: str, rows_at_once: int | None = None) -> DataFrame:
    """Write ``df`` once to a new folder under the shared checkpoint folder and read it back.

    The result no longer depends on the tables ``df`` was computed from, so
    it stays the same while those tables change, and it is computed once.
    Tasks hold thousands of rows at once; ``rows_at_once`` sets a lower number
    for rows of some megabytes, and packs them more tightly.
    """
    spark = df.sparkSession
    location = run_path(spark, name)
    options = {ROWS_AT_ONCE: rows_at_once, "compression": "zstd"} if rows_at_once else {}
    df.write.options(**options).parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def _stored_keys_near(batch: DataFrame, stored: DataFrame, key: list[str], date: str | None) -> DataFrame:
    """Stored keys that can collide with the batch: within the batch's time span."""
    keys = stored
    if date is not None:
        # Bounds travel as text: as Python datetimes they would shift with the session's time zone.
        kind = stored.schema[date].dataType
        ends = batch.agg(F.min(date).cast("string"), F.max(date).cast("string")).first()
        if ends[0] is None:
            return stored.select(*key).limit(0)
        lo, hi = (F.lit(end).cast(kind) for end in ends)
        keys = keys.filter(F.col(date).between(lo, hi))
        if "month" in stored.columns:
            # A store compacted into month partitions is pruned to the batch's months.
            keys = keys.filter(F.col("month").between(F.trunc(lo, "month"), F.trunc(hi, "month")))
    return keys.select(*key)


def append_unique(
    batch: DataFrame,
    stored: DataFrame,
    target: str,
    key: list[str],
    mode: str = "error",
    date: str | None = "date",
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Append ``batch`` to the table at ``target`` under the unique ``key``; return the rows written.

    ``stored`` is the table's current content.  The batch, and the rows left
    of it, are staged first: their plans may read the table being appended
    to, and the check, the write and the result must see the same rows.  In ``error`` mode a key already stored or repeated inside
    the batch fails the job naming a station and nothing is written; in
    ``skip`` mode such rows are left out.  Columns are written by name.
    """
    rows = new_rows(batch, stored, key, mode, date)
    writer = rows.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return rows


def new_rows(batch: DataFrame, stored: DataFrame, key: list[str], mode: str = "error", date: str | None = "date") -> DataFrame:
    """The staged rows of ``batch`` that :func:`append_unique` would write."""
    if mode not in ("error", "skip"):
        raise ValueError("mode must be 'error' or 'skip'")
    batch = stage(batch, "batch")
    existing = _stored_keys_near(batch, stored, key, date)
    if mode == "error":
        clash = batch.join(existing, key, "left_semi").select(key[0])
        repeated = batch.groupBy(*key).count().filter("count > 1").select(key[0])
        found = clash.unionByName(repeated).limit(1).collect()
        if found:
            raise KeyConflictError(f"unique key conflict for {key[0]} {found[0][0]}")
        return batch
    return stage(batch.join(existing, key, "left_anti").dropDuplicates(key), "new_rows")


def write_unique_table(rows: DataFrame, target: str, key: list[str], partition_by: list[str] | None = None) -> DataFrame:
    """Write ``rows`` as a new table at ``target`` whose ``key`` must be unique.

    The rows are written to a private folder next to ``target``, checked for
    repeated keys there, and published by one rename; a repeated key fails
    the job naming a station and publishes nothing.  ``target`` must not
    exist yet.
    """
    spark = rows.sparkSession
    if path_exists(spark, target):
        raise FileExistsError(f"{target} already exists; a rebuild writes a new table")
    staging = f"{target.rstrip('/')}._writing-{uuid.uuid4().hex[:8]}"
    writer = rows.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    written = spark.read.schema(rows.schema).parquet(staging)
    repeated = written.groupBy(*key).count().filter("count > 1").select(key[0]).limit(1).collect()
    if repeated:
        raise KeyConflictError(f"unique key conflict for {key[0]} {repeated[0][0]}")
    rename_path(spark, staging, target)
    return spark.read.schema(rows.schema).parquet(target)


# Bytes of input per output task when a writer range-partitions its rows.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def range_partitions(df: DataFrame, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """How many ranges to cut ``df`` into so each holds about ``target_bytes``.

    Uses the optimizer's size estimate (file sizes for a scan), so no job
    runs; never fewer ranges than the cluster's default parallelism.  When
    the size is unknown the session's shuffle partition count is used.
    """
    spark = df.sparkSession
    estimate = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    size = int(estimate if isinstance(estimate, int) else estimate.toString())
    unknown = int(spark.conf.get("spark.sql.defaultSizeInBytes", str(2**63 - 1)))
    floor = spark.sparkContext.defaultParallelism
    if size >= unknown // 1000:  # also when columns were dropped since
        return max(floor, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return max(floor, -(-size // target_bytes))


def ensure_table(spark, location: str, schema) -> DataFrame:
    """Create an empty table with ``schema`` at ``location`` unless one exists; return it."""
    if not path_exists(spark, location):
        spark.createDataFrame([], schema).write.mode("append").parquet(location)
    return spark.read.schema(schema).parquet(location)


def append_by_name(df: DataFrame, target: str, columns: list[str]) -> None:
    """Append ``df`` to the table at ``target``, matching its columns by name."""
    df.select(*columns).write.mode("append").parquet(target)


def write_month_partitions(df: DataFrame, target: str, month: str = "month", order: list[str] | None = None) -> None:
    """Write ``df`` partitioned by its month column, replacing only the months written.

    Rows are range-partitioned on (month, *order), so a month spreads over
    several tasks and each writes a few sorted files, instead of one task
    writing a whole month.
    """
    keys = [month, *(order or [])]
    (
        df.repartitionByRange(range_partitions(df), *keys)
        .sortWithinPartitions(*keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(month)
        .parquet(target)
    )


def write_replacing_partitions(df: DataFrame, target: str, partition_by: list[str]) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions written."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(target)


def compact_table(df: DataFrame, target: str, order: list[str], month_of: str = "date") -> DataFrame:
    """Rewrite a table into month partitions sorted by ``order``, rows unchanged.

    Rows are range-partitioned on (month, *order) into ranges of about
    ``TARGET_PARTITION_BYTES`` of input, so a month and even a busy station
    spread over many tasks, and each file is sorted.  The table is
    written to a private folder next to ``target`` and published by one
    rename once the write has finished, so readers see no table or the whole
    new one.  ``target`` must not exist yet.
    """
    spark = df.sparkSession
    if path_exists(spark, target):
        raise FileExistsError(f"{target} already exists; compaction writes a new table")
    staging = f"{target.rstrip('/')}._writing-{uuid.uuid4().hex[:8]}"
    keyed = df.withColumn("month", F.trunc(F.col(month_of), "month"))
    sort_cols = ["month", *order]
    (
        keyed.repartitionByRange(range_partitions(df), *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .write.partitionBy("month")
        .parquet(staging)
    )
    rename_path(spark, staging, target)
    return spark.read.schema(keyed.schema).parquet(target)


def write_run_report(report: DataFrame, target: str, day: str | None = None, run_date: str = "run_date") -> DataFrame:
    """Publish a run report under its run date; rerunning a run date replaces its rows.

    With ``day`` the report holds that run date only, and replaces it even
    when the run had nothing to report.
    """
    if day is None:
        write_replacing_partitions(report, target, [run_date])
    else:
        report.drop(run_date).write.mode("overwrite").parquet(f"{target.rstrip('/')}/{run_date}={day}")
    return report.sparkSession.read.schema(report.schema).parquet(target).select(report.columns)
