"""Station catalog: names, selection, duplicate audit and bootstrap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxledger.schemas import CATALOG_SCHEMA
from wxledger.sources.station_list import parse_station_list
from wxledger.sources.tables import path_exists

# Default name pattern of the stations the daily job loads.
DEFAULT_PATTERN = "HOUSTON"


def _first_line_order() -> F.Column:
    # Listed lines come first in list and line order; manual stations after.
    return F.struct(F.col("list_id").isNull(), F.col("list_id"), F.col("line_no"))


def station_names(catalog: DataFrame) -> DataFrame:
    """One row per catalog id: ``station_name`` is the name on its first line."""
    return catalog.groupBy("station").agg(F.min_by("name", _first_line_order()).alias("station_name"))


def catalog_ids(catalog: DataFrame) -> DataFrame:
    """Distinct catalog ids."""
    return catalog.select("station").distinct()


def select_stations(catalog: DataFrame, pattern: str | None = DEFAULT_PATTERN, ids: list[str] | tuple = ()) -> DataFrame:
    """Catalog rows whose name matches ``pattern`` (case-sensitive, anywhere) or whose id is listed."""
    cond = F.lit(False)
    if pattern:
        cond = cond | F.coalesce(F.col("name").rlike(pattern), F.lit(False))
    if ids:
        cond = cond | F.col("station").isin(list(ids))
    return catalog.filter(cond)


def name_table(catalog: DataFrame) -> DataFrame:
    """Materialized id -> first-name table, broadcast when its size is proven small."""
    names = station_names(catalog).select(F.col("station").alias("_sid"), "station_name", F.lit(True).alias("_known"))
    return names


def lookup_station_names(
    df: DataFrame, catalog: DataFrame | None, station: str = "station", names: DataFrame | None = None
) -> DataFrame:
    """Add ``station_name`` from the catalog; the job fails on an id the catalog lacks.

    Ids compare as exact text, so leading zeros count.  The name table has
    one row per catalog id and is broadcast when its size is proven small;
    pass ``names`` (from :func:`name_table`) to reuse one across batches.
    """
    if names is None:
        names = name_table(catalog)
    joined = df.join(names, F.col(station) == F.col("_sid"), "left")
    unknown = F.raise_error(F.concat(F.lit("station id not in the catalog: "), F.col(station)))
    checked = joined.filter(F.when(F.col("_known").isNull(), unknown).otherwise(F.lit(True)))
    return checked.drop("_sid", "_known")


def duplicate_station_ids(catalog: DataFrame) -> DataFrame:
    """Ids listed on two or more lines, which would be fetched and loaded twice."""
    return (
        catalog.groupBy("station")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.min_by("name", _first_line_order()).alias("first_name"),
            F.countDistinct("name").alias("n_names"),
        )
        .filter(F.col("n_lines") >= 2)
    )


def manual_station_rows(spark: SparkSession, manual: list[tuple[str, str, str]]) -> DataFrame:
    """Hand-entered (awsmsc, wban, name) stations as catalog rows without a list line."""
    rows = [(a, w, n, None, None, None) for a, w, n in manual]
    df = spark.createDataFrame(rows, CATALOG_SCHEMA)
    return df.withColumn("station", F.concat("awsmsc", "wban"))


def build_catalog(lines: DataFrame, manual: list[tuple[str, str, str]] = ()) -> DataFrame:
    """Catalog rows: every parsed list line, then the manual stations.

    A station without a name (null) is dropped; an empty name is kept.
    """
    catalog = parse_station_list(lines)
    if manual:
        catalog = catalog.unionByName(manual_station_rows(lines.sparkSession, list(manual)))
    return catalog.filter(F.col("name").isNotNull())


def load_or_bootstrap_catalog(
    spark: SparkSession, location: str, lines: DataFrame, manual: list[tuple[str, str, str]] = ()
) -> DataFrame:
    """Use the stored catalog at ``location`` when it exists with rows, else build and store it.

    Building parses the station list, adds the manual stations and writes the
    result once; a second run finds the stored rows and builds nothing.
    """
    if path_exists(spark, location):
        stored = spark.read.schema(CATALOG_SCHEMA).parquet(location)
        if not stored.isEmpty():
            return stored
    # An absent or empty catalog gets the built rows appended; nothing is removed.
    build_catalog(lines, manual).select(*CATALOG_SCHEMA.fieldNames()).write.mode("append").parquet(location)
    return spark.read.schema(CATALOG_SCHEMA).parquet(location)
