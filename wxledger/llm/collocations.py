"""Mining the phrases whose words belong together most, by best-first growth.

A phrase of two or three words scores by how often it occurs against how often the
two parts of its weakest cut do.  A phrase cannot be more frequent than its first
words, so their counts bound the score of every longer phrase that begins with
them; the same holds for its last words.

Words and pairs are counted first.  Then the frontier is opened from the best scores
downwards: only triples that may reach the level looked at, or that may absorb a
pair which does, are counted.  When a language has enough surviving phrases at or
above the level, nothing below it can matter any more; otherwise its level is
lowered and the next triples are counted.

Words travel as 64-bit hashes of language and word.  Sets of words and pairs reach
the tasks as bit fields of bounded size, which only save work: what they let through
by chance is counted and dropped by an exact join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxledger.llm.staging import staged
from wxledger.llm.text import hash_words, mix, slices, text_bytes
from wxledger.sources.tables import read_table

LIMIT = 2000
LEAST_COUNT = 10
ABSORBED_PERCENT = 50
UNKNOWN = "und"
SLICE_BYTES = 1 << 20  # a slice takes some hundred times as much memory while its words are counted
FIRST_LEVEL = 4  # times the limit: how many of the best pairs are opened at first
MOST_FIELD_BITS = 26

_KIND = np.zeros(256, np.uint8)
_KIND[[9, 32]] = 1
_KIND[list(b".,;:!?\n\v\f\r")] = 2
_TURN = 17  # tells the pair (a, b) from (b, a)


@dataclass
class _Flow:
    """Words of some texts in order; ``joined[i]`` tells whether word i + 1 goes on in the piece of word i."""

    words: np.ndarray
    joined: np.ndarray
    data: np.ndarray
    begins: np.ndarray
    owner: np.ndarray


def _flows(batch: pa.RecordBatch) -> Iterator[tuple[_Flow, pa.Array]]:
    """The words of a batch of (text, lang) with their languages, slice by slice."""
    data, starts = text_bytes(batch.column(0))
    for low, high in slices(starts, SLICE_BYTES):
        own = starts[low : high + 1] - starts[low]
        # A line feed after every text keeps texts apart.
        part = np.insert(data[starts[low] : starts[high]], own[1:], 10)
        own = own + np.arange(len(own))
        kind = _KIND[part]
        found = hash_words(np.where(kind > 0, 32, part).astype(np.uint8), own, lower=True)
        inside = kind == 0
        begins = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
        piece = np.cumsum(kind == 2)[begins]
        owner = np.repeat(np.arange(high - low), found.counts)
        langs = batch.column(1).slice(low, high - low)
        names = langs.dictionary_encode()
        keys = [int.from_bytes(blake2b(name.encode(), digest_size=8).digest()) for name in names.dictionary.to_pylist()]
        of = np.array(keys, np.uint64)[names.indices.to_numpy()][owner] if len(owner) else np.zeros(0, np.uint64)
        yield _Flow(mix(found.hashes ^ of), np.append(piece[1:] == piece[:-1], False)[: len(piece)], part, begins, owner), langs


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a ^ (b << np.uint64(_TURN) | b >> np.uint64(64 - _TURN))


def _pair_column(a: str, b: str) -> Column:
    return F.col(a).bitwiseXOR(F.shiftleft(b, _TURN).bitwiseOR(F.shiftrightunsigned(b, 64 - _TURN)))


class _Field:
    """A set of 64-bit keys as bits at the places of their highest bits."""

    def __init__(self, keys: DataFrame, key: Column):
        """The field has 16 bits for each key, up to a fixed size."""
        self.bits = min(MOST_FIELD_BITS, max(10, (16 * keys.count()).bit_length()))
        place = F.shiftrightunsigned(key, 64 - self.bits)
        words = keys.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word"))
        bit = F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")
        found = words.agg(bit).toArrow()  # at most 2**(MOST_FIELD_BITS - 6) rows
        self.words = np.zeros(1 << (self.bits - 6), np.int64)
        self.words[found["word"].to_numpy()] = found["bits"].to_numpy()

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Which keys may be in the set."""
        place = (keys >> np.uint64(64 - self.bits)).astype(np.int64)
        return (self.words[place >> 6] >> (place & 63)) & 1 == 1


def _counted(documents: DataFrame, size: int, wanted) -> DataFrame:
    """Runs of ``size`` words (w0, w1 ...) with their number of occurrences.

    ``wanted`` takes the words of a slice, and gives for each position whether the
    run that begins there is counted.
    """
    names = [f"w{k}" for k in range(size)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for flow, _ in _flows(batch):
                whole = np.ones(max(0, len(flow.words) - size + 1), bool)
                for k in range(size - 1):
                    whole &= flow.joined[k : k + len(whole)]
                at = np.flatnonzero(whole & wanted(flow.words)[: len(whole)])
                runs = [flow.words[at + k] for k in range(size)]
                key = runs[0]
                for following in runs[1:]:
                    key = mix(_pair(key, following))
                _, first, times = np.unique(key, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([*(pa.array(run[first].view(np.int64)) for run in runs), pa.array(times, pa.int64())], [*names, "n"])

    kinds = ", ".join(f"{name} bigint" for name in names)
    return documents.mapInArrow(count, f"{kinds}, n bigint").groupBy(*names).agg(F.sum("n").alias("n"))


def _word_counts(documents: DataFrame) -> DataFrame:
    """lang, word and n of every distinct word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for flow, langs in _flows(batch):
                words, first, times = np.unique(flow.words, return_index=True, return_counts=True)
                names = langs.take(pa.array(flow.owner[first]))
                yield pa.RecordBatch.from_arrays([names, pa.array(words.view(np.int64)), pa.array(times, pa.int64())], ["lang", "word", "n"])

    return documents.mapInArrow(count, "lang string, word bigint, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _spelled(documents: DataFrame, words: DataFrame) -> DataFrame:
    """word and its text, for the wanted words."""
    field = _Field(words, F.col("word"))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for flow, _ in _flows(batch):
                found, first = np.unique(flow.words, return_index=True)
                kept = field(found)
                texts = []
                for begin in flow.begins[first[kept]].tolist():
                    end = begin
                    while not _KIND[flow.data[end]]:  # a line feed ends every text
                        end += 1
                    # Only A-Z change, not letters of other alphabets.
                    texts.append(flow.data[begin:end].tobytes().lower().decode())
                yield pa.RecordBatch.from_arrays([pa.array(found[kept].view(np.int64)), pa.array(texts, pa.string())], ["word", "text"])

    return documents.mapInArrow(spell, "word bigint, text string").dropDuplicates(["word"]).join(words, "word")


def _score(a: str, left: str, right: str) -> Column:
    """floor(1000000 * a * a / (left * right)), in whole numbers of up to 38 digits."""
    a, left, right = (f"cast({x} as decimal(16, 0))" for x in (a, left, right))
    return F.expr(f"(1000000 * {a} * {a}) div ({left} * {right})")


def _opened_triples(documents: DataFrame, pairs: DataFrame, levels: DataFrame) -> DataFrame:
    """Triples that may reach their language's level, or absorb a pair that does, with score and parts."""
    level = pairs.join(levels, "lang")
    reached, grown, ended = (
        _Field(level.where(F.col(bound) >= F.col("level")), _pair_column("w0", "w1")) for bound in ("score", "as_first", "as_last")
    )

    def wanted(words: np.ndarray) -> np.ndarray:
        key = _pair(words[:-1], words[1:])
        own, first, last = reached(key), grown(key), ended(key)
        return own[:-1] | own[1:] | (first[:-1] & last[1:])

    triples = _counted(documents, 3, wanted).where(F.col("n") >= LEAST_COUNT)
    firsts = pairs.select("lang", "w0", "w1", F.col("n").alias("n01"), F.col("left").alias("n0"))
    lasts = pairs.select(F.col("w0").alias("w1"), F.col("w1").alias("w2"), F.col("n").alias("n12"), F.col("right").alias("n2"))
    known = triples.join(firsts, ["w0", "w1"]).join(lasts, ["w1", "w2"])
    cuts = [F.struct(_score("n", x, y).alias("score"), F.lit(k).alias("k"), F.col(x).alias("left"), F.col(y).alias("right")) for k, x, y in ((1, "n0", "n12"), (2, "n01", "n2"))]
    return known.withColumn("cut", F.least(*cuts)).select("lang", "w0", "w1", "w2", "n", "cut.score", "cut.left", "cut.right")


def mine_phrases(documents: DataFrame, limit: int = LIMIT, text: str = "text", lang: str = "lang") -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Phrases have two or three words within a piece of text (pieces end at marks and
    line ends), A-Z in lower case, and occur ten times or more.  ``a`` is a
    phrase's count, ``l`` and ``r`` are those of the parts of its weakest cut, ``n``
    counts the language's words, and score is floor(1000000 * a * a / (l * r)).
    A pair is absorbed by a triple that holds it and occurs half as often or more.
    Ties go to the more frequent phrase, then by text.  Texts without a language
    count as ``und``; null texts have no words.
    """
    docs = documents.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(F.col(lang), F.lit(UNKNOWN)).alias("lang"))
    words = staged(_word_counts(docs), "phrase-words")
    sizes = words.groupBy("lang").agg(F.sum("n").alias("total"))
    common = words.where(F.col("n") >= LEAST_COUNT)
    frequent = _Field(common, F.col("word"))

    def both(found: np.ndarray) -> np.ndarray:
        kept = frequent(found)
        return kept[:-1] & kept[1:]

    pairs = _counted(docs, 2, both).where(F.col("n") >= LEAST_COUNT)
    pairs = pairs.join(common.select("lang", F.col("word").alias("w0"), F.col("n").alias("left")), "w0")
    pairs = pairs.join(common.select(F.col("word").alias("w1"), F.col("n").alias("right")), "w1")
    # What a longer phrase scores at most that begins, or ends, with the pair.
    bounds = {"score": _score("n", "left", "right"), "as_first": F.expr("1000000 * n div left"), "as_last": F.expr("1000000 * n div right")}
    pairs = staged(pairs.withColumns(bounds), "phrase-pairs")

    settled, opened, open_langs = None, FIRST_LEVEL * limit, sizes.select("lang")
    best_first = Window.partitionBy("lang").orderBy(F.desc("score"))
    while True:
        # The level of a language is the score of its last opened pair; 0 opens all.
        ranked = pairs.withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= opened)
        levels = ranked.groupBy("lang").agg(F.when(F.count("*") == opened, F.min("score")).otherwise(0).alias("level"))
        levels = staged(open_langs.join(levels, "lang"), "phrase-levels")
        triples = staged(_opened_triples(docs, pairs, levels), "phrase-triples")
        inside = triples.select("n", F.explode(F.array(F.struct("w0", "w1"), F.struct(F.col("w1").alias("w0"), F.col("w2").alias("w1")))).alias("pair"))
        inside = inside.groupBy("pair.w0", "pair.w1").agg(F.max("n").alias("longer"))
        alone = pairs.join(inside, ["w0", "w1"], "left").where(F.coalesce(100 * F.col("longer") < ABSORBED_PERCENT * F.col("n"), F.lit(True)))
        columns = ["lang", "w0", "w1", "w2", "n", "left", "right", "score"]
        phrases = alone.withColumn("w2", F.lit(None).cast("bigint")).select(columns).unionByName(triples.select(columns))
        phrases = staged(phrases.join(levels, "lang").where(F.col("score") >= F.col("level")), "phrase-settled")
        enough = phrases.groupBy("lang").agg(F.count("*").alias("found"))
        state = levels.join(enough, "lang", "left").withColumn("done", (F.col("level") == 0) | (F.coalesce("found", F.lit(0)) >= limit))
        now = phrases.join(state.where("done").select("lang"), "lang").select(columns)
        settled = now if settled is None else settled.unionByName(now)
        open_langs = staged(state.where(~F.col("done")).select("lang"), "phrase-open")
        if open_langs.isEmpty():
            break
        opened *= 4

    order = [F.desc("score"), F.desc("n")]
    ahead = settled.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("place") <= limit)
    ahead = staged(ahead.drop("place"), "phrase-best")
    used = ahead.select(F.explode(F.array("w0", "w1", "w2")).alias("word")).dropna().distinct()
    texts = staged(_spelled(docs, staged(used, "phrase-used")), "phrase-texts")
    for k in range(3):
        ahead = ahead.join(texts.select(F.col("word").alias(f"w{k}"), F.col("text").alias(f"text{k}")), f"w{k}", "left")
    ahead = ahead.withColumn("phrase", F.concat_ws(" ", "text0", "text1", "text2")).join(sizes, "lang")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))
    return (
        ahead.withColumn("rank", place.cast("long"))
        .where(F.col("rank") <= limit)
        .select("lang", "rank", "phrase", F.col("n").alias("a"), F.col("left").alias("l"), F.col("right").alias("r"), F.col("total").alias("n"), "score")
    )


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best phrases of each language in all documents."""
    return mine_phrases(read_table(spark, folder, "documents"))
