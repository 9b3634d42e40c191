"""Station list text: the downloaded directory of station id pairs and names.

A list starts with six preamble lines and a header (``AWSMSC WBAN NAME``) on
line 7; each later line holds a 6-digit id, a 5-digit id and a free-text name
separated by runs of white space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Lines before the first station line: six preamble lines and the header.
HEADER_LINE = 7


def read_station_list_text(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read station list files into (list_id, line_no, line) rows.

    Each list is a small text file read whole so that line numbers are exact;
    ``list_id`` numbers the files in path order.
    """
    files = spark.read.text(paths, wholetext=True).select(F.col("_metadata.file_path").alias("path"), "value")
    files = files.withColumn("list_id", F.dense_rank().over(Window.orderBy("path")))
    lines = files.select(
        F.col("list_id").cast("bigint").alias("list_id"),
        F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "line"),
    )
    return lines.select("list_id", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def parse_station_list(lines: DataFrame) -> DataFrame:
    """Parse station list lines into catalog rows.

    Lines after the header are split on runs of spaces, tabs and carriage
    returns, ignoring leading and trailing white space: token 1 is ``awsmsc``,
    token 2 ``wban`` and the rest, joined by single spaces, the ``name`` ('' for
    a two-token line).  Blank and one-token lines are dropped.  ``station`` is
    the two ids concatenated, leading zeros kept.  Repeated ids stay.
    """
    tokens = F.regexp_extract_all(F.col("line"), F.lit(r"([^ \t\r\n]+)"), 1)
    parsed = lines.filter(F.col("line_no") > HEADER_LINE).select(
        F.col("list_id").cast("bigint").alias("list_id"),
        F.col("line_no").cast("int").alias("line_no"),
        tokens.alias("_t"),
    )
    parsed = parsed.filter(F.size("_t") >= 2)
    awsmsc = F.col("_t")[0]
    wban = F.col("_t")[1]
    name = F.array_join(F.slice(F.col("_t"), 3, F.size("_t") - 2), " ")
    return parsed.select(
        awsmsc.alias("awsmsc"),
        wban.alias("wban"),
        name.alias("name"),
        F.concat(awsmsc, wban).alias("station"),
        "list_id",
        "line_no",
    )
