"""Exact near-duplicate groups by a Jaccard join in metric space.

Jaccard distance is a metric, so a document tells its neighbours apart from
others through its distances to pivots.

1. The first pivots are single word runs.  A text lies nearest to those that it
   holds; taken in one fixed order, rare ones first, two texts within the wanted
   distance share one of their first few.  Each text is therefore copied into
   the regions of just these, and no pair is lost.  A region is cut where the next
   larger set is too large to be linked with any smaller one.
2. Inside the regions documents become pivots.  Each text joins the Voronoi
   region of the pivot it shares most with, their distance is worked out exactly,
   and texts within reach of it are linked.
3. Regions that still hold several components are joined again, first with a few more
   pivots and then each text with those of other components.  Pairs whose distances to a common pivot differ by
   more than the wanted distance cannot be neighbours (triangle inequality) and
   are dropped, as are those whose class counts differ too much.  A region too
   large for one task is divided into parts that meet in pairs.

Equal sets are joined once.  A large group of copies costs a few comparisons a
text, not one for each pair, and only pairs that may be near leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxledger.llm.components import connected_components
from wxledger.llm.staging import staged
from wxledger.llm.text import hash_words, mix, shingles, slices, text_bytes
from wxledger.sources.tables import read_table

ORDER_SAMPLE = 10_000
FREQUENT_IN_SAMPLE = 3
CLASSES = 256
REGION_PART = 1024
REGION_PIVOTS = 8
PAIRS_AT_ONCE = 10_000
FILTER_BITS = 24
_SIGNATURES = "doc_id bigint, n bigint, sum bigint, parity bigint, leads array<bigint>, sketch binary"


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct word runs."""
    data, starts = text_bytes(texts)
    for low, high in slices(starts):
        own = starts[low : high + 1]
        hashes, owner = shingles(hash_words(data[own[0] : own[-1]], own - own[0], lower=True), size)
        cuts = np.searchsorted(owner, np.arange(high - low + 1))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield np.unique(hashes[a:b])


def _frequent_runs(documents: DataFrame, size: int) -> np.ndarray:
    """Word runs that several of about ``ORDER_SAMPLE`` texts share.

    They only come last in the order of pivots, which keeps regions small; any
    order gives the same groups.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in _sets(batch.column(0), size):
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["run"])

    share = min(1.0, ORDER_SAMPLE / max(1, documents.count()))
    sample = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))).select("text")
    counted = sample.mapInArrow(runs, "run bigint").groupBy("run").count().where(F.col("count") >= FREQUENT_IN_SAMPLE)
    return np.sort(counted.select("run").toArrow()["run"].to_numpy().view(np.uint64))


def _signatures(documents: DataFrame, size: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """Size, identity, first pivots and class counts of every text's set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, parities, leads, sketches = [], [], [], [], []
            for found in _sets(batch.column(1), size):
                n = len(found)
                late = frequent[np.minimum(np.searchsorted(frequent, found), len(frequent) - 1)] == found if len(frequent) else np.zeros(n, bool)
                ordered = np.concatenate([found[~late], found[late]]) if late.any() else found
                sizes.append(n)
                sums.append(found.sum(dtype=np.uint64).view(np.int64))
                parities.append(np.bitwise_xor.reduce(mix(found), initial=np.uint64(0)).view(np.int64))
                # A set this similar lacks at most n - ceil(n * percent / 100) of the runs.
                leads.append(ordered[: n - -(-n * percent // 100) + 1].view(np.int64))
                sketches.append(np.minimum(np.bincount((found & np.uint64(CLASSES - 1)).astype(int), minlength=CLASSES), 255).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()), pa.array(parities, pa.int64()),
                 pa.array(leads, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                ["doc_id", "n", "sum", "parity", "leads", "sketch"],
            )

    return documents.mapInArrow(describe, _SIGNATURES)


def _near(percent: int, n: np.ndarray, m: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """False where class counts alone show too many differences between two sets."""
    shared = -(-(n + m) * percent // (100 + percent))
    return np.abs(a.astype(np.int16) - b).sum(axis=1) <= n + m - 2 * shared


def _may_be_near(percent: int, n_a: Column, a: Column, n_b: Column, b: Column) -> Column:
    @F.arrow_udf("boolean")
    def near(n_a: pa.Array, a: pa.Array, n_b: pa.Array, b: pa.Array) -> pa.Array:
        left, right = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, CLASSES) for x in (a, b))
        return pa.array(_near(percent, n_a.to_numpy(), n_b.to_numpy(), left, right))

    return near(n_a, a, n_b, b)


def _shared(a: Column, b: Column) -> Column:
    """Number of common elements of two packed sets."""

    @F.arrow_udf("bigint")
    def common(a: pa.Array, b: pa.Array) -> pa.Array:
        pairs = zip(a, b, strict=True)
        return pa.array([len(np.intersect1d(np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64), True)) for x, y in pairs], pa.int64())

    return common(a, b)


def _packed_sets(documents: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """Sets of the wanted documents, and of a few others.

    The wanted ids become a bit field of fixed size, so that texts are filtered
    where they are read instead of being shuffled.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << FILTER_BITS))
    bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
    field = wanted.select(place.alias("place")).groupBy(F.floor(F.col("place") / 64).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    words = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    words[field["word"].to_numpy()] = field["bits"].to_numpy()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(2).to_numpy()
            kept = batch.filter(pa.array((words[at >> 6] >> (at & 63)) & 1 == 1))
            if len(kept):
                yield pa.RecordBatch.from_arrays([kept.column(0), pa.array([s.tobytes() for s in _sets(kept.column(1), size)], pa.binary())], ["doc_id", "runs"])

    return documents.select("doc_id", "text", place.alias("place")).mapInArrow(build, "doc_id bigint, runs binary")


class _Join:
    """Compares pairs of documents exactly; reads only what earlier filters leave."""

    def __init__(self, documents: DataFrame, signatures: DataFrame, size: int, percent: int):
        self.documents = documents
        self.sketches = signatures.select("doc_id", "n", "sketch")
        self.size = size
        self.percent = percent

    def side(self, table: DataFrame, name: str) -> DataFrame:
        return table.select(*[F.col(c).alias(name if c == "doc_id" else f"{name}_{c}") for c in table.columns])

    def possible(self, pairs: DataFrame) -> DataFrame:
        """Pairs (a, b) that sizes and class counts don't rule out."""
        both = pairs.join(self.side(self.sketches, "a"), "a").join(self.side(self.sketches, "b"), "b")
        return both.where(_may_be_near(self.percent, F.col("a_n"), F.col("a_sketch"), F.col("b_n"), F.col("b_sketch"))).select("a", "b", "a_n", "b_n")

    def measured(self, pairs: DataFrame) -> DataFrame:
        """Possible pairs with their distance and whether they are linked."""
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
        sets = staged(_packed_sets(self.documents, wanted, self.size), "near-sets")
        both = pairs.join(self.side(sets, "a"), "a").join(self.side(sets, "b"), "b")
        shared = both.select("a", "b", (F.col("a_n") + F.col("b_n")).alias("both"), _shared(F.col("a_runs"), F.col("b_runs")).alias("shared"))
        union = F.col("both") - F.col("shared")
        return shared.select("a", "b", (1 - F.col("shared") / union).alias("distance"), (100 * F.col("shared") >= self.percent * union).alias("linked"))


def _region_pairs(table: pa.Table, percent: int, pivots: int | None) -> pa.RecordBatch:
    """Pairs of different components within whole regions that may be near.

    With ``pivots``, only those of each region's first few texts.
    """
    run, low, high, part, doc, n, component, home = (
        table[c].to_numpy(zero_copy_only=False) for c in ("run", "low", "high", "part", "doc_id", "n", "component", "home")
    )
    distance = table["distance"].to_numpy(zero_copy_only=False)
    sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, CLASSES)
    opens = np.flatnonzero(np.r_[True, (np.diff(run) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)]) if len(run) else np.zeros(0, int)
    sizes = np.diff(np.r_[opens, len(run)])
    partners = np.repeat(opens + sizes, sizes) - np.arange(len(run)) - 1
    if pivots:
        partners[np.arange(len(run)) - np.repeat(opens, sizes) >= pivots] = 0
    before, found, at = np.r_[0, np.cumsum(partners)], [], 0
    while at < len(run):
        to = max(at + 1, int(np.searchsorted(before, before[at] + PAIRS_AT_ONCE, "right")) - 1)
        left = np.repeat(np.arange(at, to), partners[at:to])
        right = left + 1 + np.arange(len(left)) - np.repeat(before[at:to] - before[at], partners[at:to])
        apart = (component[left] != component[right]) & ((low[left] == high[left]) | (part[left] != part[right]))
        close = np.minimum(n[left], n[right]) * 100 >= np.maximum(n[left], n[right]) * percent
        window = (home[left] != home[right]) | (np.abs(distance[left] - distance[right]) <= 1 - percent / 100 + 1e-9)
        kept = apart & close & window
        left, right = left[kept], right[kept]
        near = _near(percent, n[left], n[right], sketch[left], sketch[right])
        found.append(np.stack([left[near], right[near]]))
        at = to
    left, right = np.concatenate(found, axis=1) if found else np.zeros((2, 0), int)
    swap = doc[left] > doc[right]
    left, right = np.where(swap, right, left), np.where(swap, left, right)
    # Texts often meet in several regions of a batch.
    pairs = np.unique(np.stack([doc[left], doc[right], n[left], n[right]]), axis=1)
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in pairs], ["a", "b", "a_n", "b_n"])


def _cross_pairs(regions: DataFrame, sketches: DataFrame, percent: int, pivots: int | None) -> DataFrame:
    """Distinct pairs (a, b) that share a region, are not yet connected and may be near.

    ``regions`` has run, doc_id, n, component, home and distance.
    """
    mixed = regions.groupBy("run").agg(F.count("*").alias("members"), F.min("component").alias("least"), F.max("component").alias("most"))
    open_ones = mixed.where("least != most").select("run", F.ceil(F.col("members") / REGION_PART).alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    meets = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    rows = (
        regions.join(open_ones, "run")
        .join(sketches.select("doc_id", "sketch"), "doc_id")
        .withColumns({"part": part, "other": meets})
        .select("run", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part",
                "doc_id", "n", "component", F.coalesce("home", "doc_id").alias("home"), F.coalesce("distance", F.lit(0.0)).alias("distance"), "sketch")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            keys = np.stack([table[c].to_numpy() for c in ("run", "low", "high")])
            whole = int(np.flatnonzero(np.r_[True, (np.diff(keys) != 0).any(axis=0)])[-1]) if len(table) else 0
            yield _region_pairs(table.slice(0, whole), percent, pivots)
            rest = table.slice(whole)  # its last region may go on in the next batch
        if rest is not None:
            yield _region_pairs(rest, percent, pivots)

    keys = ["run", "low", "high"]
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a bigint, b bigint, a_n bigint, b_n bigint").distinct()


def group_near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_shingles and component_id (smallest linked id) of every document.

    A text's set holds its distinct runs of ``size`` words, A-Z in lower case;
    a shorter text is one run.  Two documents are linked when their sets share
    ``percent`` of their union or more.  Null and wordless texts have an empty
    set and stay alone.  Runs are compared by 64-bit hashes.  Ids must not be
    null; rows with equal ids count as one document if their texts are equal.
    """
    documents = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signatures = staged(_signatures(documents, size, percent, _frequent_runs(documents, size)), "near-signatures")
    identity = ["n", "sum", "parity"]
    firsts = signatures.where("n > 0").groupBy(identity).agg(F.min("doc_id").alias("first_id"))
    members = staged(signatures.select("doc_id", *identity).join(firsts, identity, "left").select("doc_id", "n", F.coalesce("first_id", "doc_id").alias("first_id")), "near-members")
    firsts = members.where("doc_id = first_id and n > 0").select("doc_id").distinct()
    signatures = signatures.join(firsts, "doc_id", "left_semi")

    # Regions of single word runs, cut wherever set sizes lie too far apart for a link; each has one document as a pivot.
    spread = signatures.select("doc_id", "n", F.explode("leads").alias("run"))
    by_size = Window.partitionBy("run").orderBy("n", "doc_id")
    opens = F.coalesce(F.col("before") * 100 < F.col("n") * percent, F.lit(True))
    closes = F.coalesce(F.col("n") * 100 < F.col("after") * percent, F.lit(True))
    in_region = Window.partitionBy("run", "region")
    regions = staged(
        spread.withColumns({"before": F.lag("n").over(by_size), "after": F.lead("n").over(by_size)})
        .where(~(opens & closes))
        .withColumn("region", F.sum(opens.cast("int")).over(by_size))
        .withColumn("pivot", F.min(F.struct(F.xxhash64("doc_id"), "doc_id")).over(in_region)["doc_id"])
        .select(F.xxhash64("run", "region").alias("run"), "doc_id", "n", "pivot"),
        "near-regions",
    )
    join = _Join(documents, signatures, size, percent)
    nearest = (
        regions.where("doc_id != pivot").groupBy("doc_id", "pivot").count().groupBy("doc_id").agg(F.max_by("pivot", F.struct("count", "pivot")).alias("pivot"))
    )
    homes = staged(join.possible(nearest.select(F.col("doc_id").alias("a"), F.col("pivot").alias("b"))), "near-homes")
    measured = staged(join.measured(homes), "near-distances")
    links = measured.where("linked").select("a", "b")
    known = measured.select(F.col("a").alias("doc_id"), F.col("b").alias("home"), "distance")
    regions = staged(regions.join(known, "doc_id", "left").select("run", "doc_id", "n", "home", "distance"), "near-homes")
    for pivots in (REGION_PIVOTS, None):
        # The first pass joins most of a large group, so that the second has few pairs left.
        labelled = regions.join(connected_components(links), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
        possible = staged(_cross_pairs(staged(labelled, "near-labelled"), signatures, percent, pivots), "near-possible")
        links = links.unionByName(staged(join.measured(possible), "near-distances").where("linked").select("a", "b"))
    components = connected_components(links).withColumnRenamed("doc_id", "first_id")
    return members.join(components, "first_id", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "first_id").alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word runs, 85 % in common."""
    return group_near_duplicates(read_table(spark, folder, "documents"), size=4, percent=85)
