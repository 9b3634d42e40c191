"""Quality rules: fixed limits, then robust multivariate outliers for each language and source.

Every text becomes a short vector of transformed statistics.  For each group of
documents the minimum covariance determinant gives a centre and a covariance that
outliers cannot shift: from two starts, concentration steps keep the three quarters
of the documents that lie nearest and estimate again, and the start with the smaller
determinant wins.  Documents too far from the centre by Mahalanobis distance go.

All of it is column expressions and grouped sums.  A group is only ever summed up,
whatever its size: quantiles come from counts in narrow steps of the distance.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxledger.llm.staging import staged
from wxledger.sources.tables import read_table

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
LEAST_GROUP = 100
NEAREST_SHARE = 0.75
STEPS = 4
#: Squared distance beyond which a document goes; under a normal distribution one in a million would.
CUTOFF = 41.0
#: Makes the covariance of the nearest three quarters that of all, for a normal distribution in seven dimensions.
CONSISTENCY = 1.32

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOLS = r"[#*$%&|<>]"
#: Transformed statistics with the least spread each is given, as most texts may agree exactly.
SPREADS = {"word_length": 0.03, "symbols": 0.3, "capitals": 0.3, "digits": 0.6, "loud_marks": 0.3, "repeated_lines": 0.25, "repeated_words": 0.15}
_P = range(len(SPREADS))


def _size(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def text_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents with n_lines (those with a word), n_words, word_chars, n_symbols,
    n_dup_lines and n_repeat_words in a struct ``counts``.

    A null text has zeros throughout.  Windows of three words are compared by
    64-bit hashes.  ``documents`` must not have columns that begin with ``_rule``.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(_WORD))
    rows = documents.withColumns({"_rule_words": F.regexp_extract_all(body, F.lit(f"({_WORD})"), F.lit(1)), "_rule_lines": lines})
    words = F.col("_rule_words")
    starts = F.when(F.size(words) >= 3, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(F.array().cast("array<int>"))
    rows = rows.withColumn("_rule_windows", F.transform(starts, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))))
    windows = F.col("_rule_windows")
    # Equal windows end up side by side; texts without any are not sorted.
    some = F.size(F.array_distinct(windows)) < F.size(windows)
    placed = F.when(some, F.sort_array(F.transform(windows, lambda key, i: F.struct(key.alias("key"), i.alias("at")))))
    rows = rows.withColumn("_rule_sorted", placed)
    ordered = F.col("_rule_sorted")
    same = lambda x, i: F.coalesce(F.get(ordered, i)["key"] == x["key"], F.lit(False))
    again = F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1))
    covered = F.flatten(F.transform(again, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))
    counts = F.struct(
        F.size("_rule_lines").cast("long").alias("n_lines"),
        F.size(words).cast("long").alias("n_words"),
        (F.length(body) - F.regexp_count(body, F.lit(r"[\x20\x09-\x0D]"))).cast("long").alias("word_chars"),
        _size(body, _SYMBOLS).alias("n_symbols"),
        (F.size("_rule_lines") - F.size(F.array_distinct("_rule_lines"))).cast("long").alias("n_dup_lines"),
        F.when(ordered.isNotNull(), F.size(F.array_distinct(covered))).otherwise(0).cast("long").alias("n_repeat_words"),
    )
    return rows.withColumn("counts", counts).drop("_rule_words", "_rule_windows", "_rule_sorted", "_rule_lines")


def _vector(text: Column, counts: Column) -> Column:
    """Transformed statistics in the order of SPREADS; shares grow like their logarithm."""
    share = lambda n: F.log1p(100 * n / F.greatest(counts["word_chars"], F.lit(1)))
    words = F.greatest(counts["n_words"], F.lit(1))
    return F.array(
        F.log((counts["word_chars"] + 1) / words),
        share(counts["n_symbols"]),
        share(_size(text, r"\p{Lu}")),
        share(_size(text, r"[0-9]")),
        share(_size(text, "[!?]")),
        counts["n_dup_lines"] / F.greatest(counts["n_lines"], F.lit(1)),
        F.sqrt(counts["n_repeat_words"] / words),
    )


def _sum(terms: Iterable[str]) -> str:
    return " + ".join(terms) or "0"


def _estimates(rows: DataFrame) -> DataFrame:
    """Centre, inverse root of the covariance (by rows) and log determinant per group and start."""
    below = [(i, j) for i in _P for j in range(i + 1)]
    sums = [f"avg(x[{i}]) as c{i}" for i in _P] + [f"avg(x[{i}] * x[{j}]) as s{i}{j}" for i, j in below]
    found = rows.groupBy("group", "start").agg(*map(F.expr, sums))
    least = [spread * spread for spread in SPREADS.values()]
    covariance = [f"{CONSISTENCY} * (s{i}{j} - c{i} * c{j}) + {least[i] if i == j else 0} as v{i}{j}" for i, j in below]
    found = found.selectExpr("group", "start", *(f"c{i}" for i in _P), *covariance)
    # Cholesky factor l, column by column, and then its inverse r.
    for j in _P:
        known = _sum(f"l{j}{k} * l{j}{k}" for k in range(j))
        found = found.selectExpr("*", f"sqrt(greatest(v{j}{j} - ({known}), 1e-9)) as l{j}{j}")
        found = found.selectExpr("*", *(f"(v{i}{j} - ({_sum(f'l{i}{k} * l{j}{k}' for k in range(j))})) / l{j}{j} as l{i}{j}" for i in _P[j + 1 :]))
    for i in _P:
        row = [f"-({_sum(f'l{i}{k} * r{k}{j}' for k in range(j, i))}) / l{i}{i} as r{i}{j}" for j in range(i)]
        found = found.selectExpr("*", *row, f"1 / l{i}{i} as r{i}{i}")
    centre, root = (", ".join(names) for names in ((f"c{i}" for i in _P), (f"r{i}{j}" for i, j in below)))
    return found.selectExpr("group", "start", f"array({centre}) as centre", f"array({root}) as root", f"{_sum(f'ln(l{i}{i})' for i in _P)} as determinant")


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x`` from ``centre``."""
    parts = [_sum(f"root[{i * (i + 1) // 2 + j}] * (x[{j}] - centre[{j}])" for j in range(i + 1)) for i in _P]
    return F.expr(_sum(f"power({part}, 2)" for part in parts))


def _quantile(rows: DataFrame, keys: list[str], value: str, share: float, step: float) -> DataFrame:
    """Per key, the least multiple of ``step`` that ``share`` of the values don't exceed."""
    counted = rows.groupBy(*keys, F.ceil(F.col(value) / step).alias("place")).agg(F.count("*").alias("n"))
    every = Window.partitionBy(*keys)
    ahead = every.orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    reached = counted.withColumns({"upto": F.sum("n").over(ahead), "all": F.sum("n").over(every)}).where(F.col("upto") >= share * F.col("all"))
    return reached.groupBy(*keys).agg((F.min("place") * step).alias("quantile"))


def _nearest(rows: DataFrame, distance: Column) -> DataFrame:
    """The nearest three quarters of each group and start."""
    # Steps of the logarithm stay as fine for small distances as for large ones.
    measured = rows.withColumn("far", F.log(distance + 1e-3))
    cut = _quantile(measured, ["group", "start"], "far", NEAREST_SHARE, 0.01)
    return measured.join(cut, ["group", "start"]).where(F.col("far") <= F.col("quantile")).select("group", "start", "x")


def robust_estimates(rows: DataFrame) -> DataFrame:
    """centre and root (for distances) of each group of (group, x), by the minimum covariance determinant."""
    placed = rows.select("group", F.posexplode("x").alias("i", "v"))
    middle = _quantile(placed, ["group", "i"], "v", 0.5, 0.01)
    off = placed.join(middle, ["group", "i"]).withColumn("off", F.abs(F.col("v") - F.col("quantile")))
    spread = _quantile(off, ["group", "i"], "off", 0.5, 0.01).withColumnRenamed("quantile", "spread")
    listed = lambda name: F.transform(F.sort_array(F.collect_list(F.struct("i", name))), lambda s: s[name])  # one value per statistic
    medians = middle.join(spread, ["group", "i"]).groupBy("group").agg(listed("quantile").alias("middle"), listed("spread").alias("spread"))
    scaled = F.expr(_sum(f"power((x[{i}] - middle[{i}]) / (1.48 * spread[{i}] + {least}), 2)" for i, least in enumerate(SPREADS.values())))
    by_median = _nearest(rows.join(medians, "group").withColumn("start", F.lit(0)), scaled)
    starts = by_median.unionByName(rows.select("group", F.lit(1).alias("start"), "x"))
    found = staged(_estimates(starts), "rule-estimates")
    for _ in range(STEPS):
        found = staged(_estimates(_nearest(rows.join(found, "group"), _distance())), "rule-estimates")
    best = F.min_by(F.struct("centre", "root"), F.struct("determinant", "start")).alias("best")
    return found.groupBy("group").agg(best).select("group", "best.*")


def judge_quality(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """The counts of every document, whether it fails a fixed limit, and whether it is kept.

    Returns doc_id, the columns of :func:`text_counts`, base_failed (under 50 words,
    or over half of them in repeated windows), distance (squared; null for those) and
    kept.  Groups of under 100 documents are judged together; where even those are
    too few, all that pass the limits are kept.  Null languages and sources are
    values of their own.  A null text is an empty one.  Repeated rows count one by one.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(source).alias("source"))
    counted = text_counts(rows)
    counts = F.col("counts")
    failed = (counts["n_words"] < LEAST_WORDS) | (100 * counts["n_repeat_words"] > MOST_REPEATED_PERCENT * counts["n_words"])
    vector = _vector(F.coalesce("text", F.lit("")), counts)
    own = F.to_json(F.struct("lang", "source")).alias("group")
    measured = staged(counted.select("doc_id", own, "counts.*", failed.alias("base_failed"), vector.alias("x")), "rule-statistics")
    sizes = measured.where("not base_failed").groupBy("group").agg(F.count("*").alias("size"))
    pooled = F.when(F.col("size") >= LEAST_GROUP, F.col("group")).otherwise("").alias("pool")
    pools = staged(sizes.select("group", pooled, "size"), "rule-groups")
    usable = pools.groupBy("pool").agg(F.sum("size").alias("size")).where(F.col("size") >= LEAST_GROUP)
    passed = measured.where("not base_failed").join(pools.select("group", "pool"), "group").select(F.col("pool").alias("group"), "x")
    estimates = staged(robust_estimates(passed.join(usable.select(F.col("pool").alias("group")), "group", "left_semi")), "rule-estimates")
    known = pools.select("group", "pool").join(estimates.withColumnRenamed("group", "pool"), "pool").drop("pool")
    distance = F.when(~F.col("base_failed"), _distance())
    return (
        measured.join(known, "group", "left")
        .withColumn("distance", distance)
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= CUTOFF, F.lit(True)))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
    )


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the quality rules on every document."""
    return judge_quality(read_table(spark, folder, "documents"))
