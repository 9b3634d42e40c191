"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source is owed the same fractional number of copies.  Its
whole part is given outright; the fractions are settled in pairs: words move at
random from one document to another until one of the two is wholly in or out,
each keeping its expected share, and the other goes on to the next pair.  No
words are lost on the way, so a source ends within half a document of its
target.  Pairs are settled in bounded blocks, and what a block leaves over (one
document) meets the other blocks' remainders in the next level of a tree.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxledger.llm.staging import staged
from wxledger.llm.text import WORD
from wxledger.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_COPIES = 2.0
BLOCK = 128
_UNIT = "struct<doc_id:bigint,size:bigint,n:bigint,part:double>"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """source, documents, source_size and target (words) of every source.

    Sources in code-point order, null last, take the weights in turn.  A target
    stops at ``most`` times the source's size and the excess goes to the others
    by weight: the level at which all targets add up is found from the sources
    in order of the level that fills them.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    filled = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (F.col("wanted") - F.col("filled_before")) / (F.col("all_weight") - F.col("weight_before"))
    return (
        totals.withColumn("weight", weight)
        .withColumn("full_at", F.col("source_size") * most / F.col("weight"))
        .withColumn("wanted", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("all_weight", F.sum("weight").over(everything))
        .withColumn("filled_before", F.coalesce(F.sum(F.col("source_size") * most).over(filled), F.lit(0.0)))
        .withColumn("weight_before", F.coalesce(F.sum("weight").over(filled), F.lit(0.0)))
        .withColumn("own_level", level)
        .withColumn("level", F.max(F.when(F.col("own_level") <= F.col("full_at"), F.col("own_level"))).over(everything))
        .select(
            "source",
            "documents",
            "source_size",
            F.least(F.col("source_size") * most, F.coalesce("level", "full_at") * F.col("weight")).alias("target"),
        )
    )


def _coin(unit: Column, other: Column, seed: int) -> Column:
    """An even number in [0, 1) that the two documents and the seed decide."""
    return F.pmod(F.xxhash64(unit["doc_id"], unit["size"], other["doc_id"], other["size"], F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)


def _settle_pairs(seed: int) -> Callable[[Column, Column], Column]:
    """The step of the fold over a block, with its own coin."""
    return lambda state, unit: _settle(state, unit, seed)


def _settle(state: Column, unit: Column, seed: int) -> Column:
    """Move words between the carried document and the next until one is wholly in or out."""
    held = state["held"]
    a, b = held["size"] * held["n"], unit["size"] * unit["n"]
    give = F.least((1 - held["part"]) * a, unit["part"] * b)  # to the carried one
    take = F.least(held["part"] * a, (1 - unit["part"]) * b)
    up = _coin(held, unit, seed) * (give + take) < take
    held_ends = F.when(up, (1 - held["part"]) * a <= unit["part"] * b).otherwise(held["part"] * a <= (1 - unit["part"]) * b)
    moved = F.when(up, give).otherwise(-take)
    held_part = F.when(held_ends, F.when(up, 1.0).otherwise(0.0)).otherwise(held["part"] + moved / a)
    unit_part = F.when(~held_ends, F.when(up, 0.0).otherwise(1.0)).otherwise(unit["part"] - moved / b)
    first, second = held.withField("part", held_part), unit.withField("part", unit_part)
    return F.when(held.isNull(), F.struct(unit.alias("held"), state["done"].alias("done"))).otherwise(
        F.struct(
            F.when(held_ends, second).otherwise(first).alias("held"),
            F.array_append(state["done"], F.when(held_ends, first).otherwise(second)).alias("done"),
        )
    )


def _settle_last(state: Column) -> Column:
    """All documents of a source's last block, with the one left over settled too.

    It is rounded together with the settled document whose size best makes up
    for what the rounding adds or takes, or alone where none does better.
    """
    held, done = state["held"], state["done"]
    words = held["size"] * held["n"]

    def off(unit: Column) -> Column:
        own = unit["size"] * unit["n"]
        return F.abs(F.when(unit["part"] == 0, held["part"] * words - own).otherwise((1 - held["part"]) * words - own))

    partner = F.array_min(F.transform(done, lambda u: F.struct(off(u).alias("off"), u.alias("unit"))))
    alone = F.least(held["part"], 1 - held["part"]) * words
    paired = F.coalesce(partner["off"] < alone, F.lit(False))
    flipped = F.transform(done, lambda u: F.when(u == partner["unit"], u.withField("part", 1 - u["part"])).otherwise(u))
    last = held.withField("part", F.when(paired, partner["unit"]["part"]).otherwise(F.round(held["part"])))
    return F.when(held.isNull(), done).otherwise(F.array_append(F.when(paired, flipped).otherwise(done), last))


def round_copies(shares: DataFrame, block: int = BLOCK, seed: int = 0) -> DataFrame:
    """Settle fractional shares: source, doc_id, size, n and part (0 or 1).

    ``shares`` has source, doc_id, size, n (equal rows, settled together), part
    (above 0, below 1) and documents (rows of the source).
    """
    start = F.struct(F.lit(None).cast(_UNIT).alias("held"), F.array().cast(f"array<{_UNIT}>").alias("done"))
    width = shares.agg(F.max("documents")).first()[0] or 0
    units, done, level = shares, [], 0
    while True:
        # Blocks hold about `block` documents each, however large their source is.
        blocks = F.ceil(F.col("documents") / block)
        folded = staged(
            units.withColumn("block", F.pmod(F.xxhash64("doc_id", "size", F.lit(seed + level)), blocks))
            .groupBy("source", "block")
            .agg(
                F.sort_array(F.collect_list(F.struct("doc_id", "size", "n", "part"))).alias("units"),
                F.first("documents").alias("documents"),
            )
            .select("source", "documents", F.aggregate("units", start, _settle_pairs(seed + level)).alias("state")),
            f"mix-level{level}",
        )
        if width <= block:
            last = folded.select("source", F.inline(_settle_last(F.col("state"))))
            return reduce(DataFrame.unionByName, done, last)
        done.append(folded.select("source", F.inline("state.done")))
        left_over = folded.where("state.held is not null")
        units = left_over.select("source", F.ceil(F.col("documents") / block).alias("documents"), "state.held.*")
        width, level = ceil(width / block), level + 1


def mix_sources(
    documents: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most: float = MOST_COPIES,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """doc_id, source, size (words), n (rows alike in these), source_size, target and copies.

    Together the sources give ``share`` times all words.  Equal rows are settled
    as one.  Null and wordless texts have size 0, weigh nothing and are kept
    once when a copy or more is owed.  A null id or source is a value like any
    other; an empty table gives no rows.
    """
    sizes = documents.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        F.col(source).alias("source"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    sizes = staged(sizes, "mix-sizes")
    targets = source_targets(sizes, weights, share, most)
    # One row per source; Spark broadcasts it only when its measured size allows.
    owed = staged(
        sizes.groupBy("doc_id", "source", "size")
        .agg(F.count("*").alias("n"))
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .drop("of")
        .withColumn("owed", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0))
        .withColumn("part", F.col("owed") - F.floor("owed")),
        "mix-owed",
    )
    open_ones = (F.col("size") > 0) & F.col("part").between(1e-9, 1 - 1e-9)
    rounded = round_copies(owed.where(open_ones).select("source", "doc_id", "size", "n", "part", "documents"), seed=seed)
    keys = ["doc_id", "source", "size"]
    settled = rounded.select(*[F.col(k).alias(f"of_{k}") for k in keys], F.col("part").alias("extra"))
    same = [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys]
    whole = F.when(F.col("size") > 0, F.round("owed")).otherwise(F.least(F.lit(1), F.ceil("owed")))
    return owed.join(settled, same, "left").select(
        *keys,
        "n",
        "source_size",
        "target",
        F.coalesce(F.floor("owed") + F.col("extra"), whole).cast("long").alias("copies"),
    )


def repeat_documents(documents: DataFrame, **options) -> DataFrame:
    """The documents (doc_id, source, text and others), each as often as the mix takes it.

    Takes the options of `mix_sources`.
    """
    size = F.coalesce(F.regexp_count(documents["text"], F.lit(WORD)), F.lit(0))
    copies = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    taken = mix_sources(documents, **options).where("copies > 0").select("doc_id", "source", "size", copies.alias("copy"))
    same = [documents[c].eqNullSafe(taken[c]) for c in ("doc_id", "source")] + [size == taken["size"]]
    return documents.join(taken, same).select([documents[c] for c in documents.columns])


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document."""
    mixed = mix_sources(read_table(spark, folder, "documents"))
    return mixed.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("n").cast("int")))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )
