"""Packing tokenised documents into sequences by exact-complement hashing.

Only the number of pieces of each length matters for the plan, so it is made
from a table of at most ``limit`` counts.  The longest piece left opens a
sequence; a single length, a pair or a triple whose sum is exactly the gap is
looked up among the lengths still available and used as often as its counts
allow.  Where none exists, the longest piece that fits goes in and the lookup is
repeated.  Pieces are then matched to their places by their rank within their
length, which needs no grouping by sequence.
"""

from __future__ import annotations

import os
import threading
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxledger.llm.staging import staged
from wxledger.sources.tables import read_table

LIMIT = 2048
END_ID = 0
CACHED_WORDS = 600_000
WORDS_AT_ONCE = 5_000
TEXTS_AT_ONCE = 500
KEPT_SECONDS = 3.0
RANK_BLOCKS = 256
# Marks that are tokens of their own after a letter; ">" may end a special token.
_MARKS = "!\"#$%&'()*+,-./:;<=?@[\\]^_`{|}~"
_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids array<int>"


class WordEncoder(dict):
    """Token ids of words as little-endian bytes, remembered up to a bound.

    The tokenizer never joins text across blanks or line feeds, so a text's ids
    are those of its words in turn.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)

    @staticmethod
    def _without_marks(word: str) -> str:
        """The word without closing marks, where they stand after a letter that normalization leaves a letter."""
        plain = word.rstrip(_MARKS)
        return plain if plain[-1:].isalpha() and plain[-1] < "\u0130" else word

    def __missing__(self, word: str) -> bytes:
        if (plain := self._without_marks(word)) != word:
            return self[plain] + self[word[len(plain) :]]
        # Case doesn't matter to the tokenizer, except in special tokens.
        if word.isascii() and "<|" not in word and word != word.lower():
            return self[word.lower()]
        ids = self.tokenizer.encode(word, add_special_tokens=False).ids if word else []
        self[word] = out = np.array(ids, "<u4").tobytes()
        return out

    @staticmethod
    def words(text: str) -> list[str]:
        return text.replace("\n", " ").split(" ")

    def learn(self, words: Iterable[str]) -> None:
        """Encode the new ones of some words, many in one call; character offsets tell whose a token is."""
        if len(self) >= CACHED_WORDS:
            self.clear()
        plain = {self._without_marks(word) for word in words if word not in self}
        new = [word for word in {word.lower() if word.isascii() and "<|" not in word else word for word in plain} if word and word not in self]
        for low in range(0, len(new), WORDS_AT_ONCE):
            some = new[low : low + WORDS_AT_ONCE]
            encoding = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            lengths = np.array([len(word) + 1 for word in some])
            at = np.array([start for start, _ in encoding.offsets], int)
            cuts = (4 * np.searchsorted(at, np.concatenate([[0], np.cumsum(lengths)]))).tolist()
            packed = np.array(encoding.ids, "<u4").tobytes()
            self.update({word: packed[x:y] for word, x, y in zip(some, cuts[:-1], cuts[1:], strict=True)})

    def ids(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.words(text)))

    def columns(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in turn, and where each text begins and the last one ends.

        Each distinct word is looked up once.
        """
        whole = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), "\n", " ")
        split = pc.split_pattern(pc.if_else(pc.match_substring(whole, "<|"), whole, pc.ascii_lower(whole)), " ")
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        self.learn(words)
        known = [self[word] for word in words]
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        codes = coded.indices.to_numpy()
        length = sizes[codes]
        ends = np.concatenate([[0], np.cumsum(length)])
        at = np.repeat((np.cumsum(sizes) - sizes)[codes] - ends[:-1], length) + np.arange(ends[-1])
        edges = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])
        return np.frombuffer(b"".join(known), "<u4")[at], ends[edges]


_ENCODERS: dict[str, WordEncoder] = {}
_RELEASES: list[threading.Timer] = []


@contextmanager
def _encoder(definition: str) -> Iterator[WordEncoder]:
    """This worker's encoder, kept from task to task and let go soon after the last one.

    Spark reuses its workers for other steps, which need the memory of the remembered words.
    """
    while _RELEASES:
        _RELEASES.pop().cancel()
    encoder = _ENCODERS.get(definition)
    if encoder is None:
        _ENCODERS.clear()
        encoder = _ENCODERS[definition] = WordEncoder(definition)
    try:
        yield encoder
    finally:
        release = threading.Timer(KEPT_SECONDS, _ENCODERS.clear)
        release.daemon = True
        _RELEASES.append(release)
        release.start()


def token_pieces(documents: DataFrame, tokenizer: str, limit: int = LIMIT, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, piece, start, length, ids_crc32 and token ids of every document's pieces.

    ``tokenizer`` is the path of a tokenizer file on the machine that plans the
    job.  A document is its tokens and one end token; only longer ones than
    ``limit`` are cut.  Empty and null texts are an end token alone.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _encoder(definition) as encoder:
            parts = (batch.slice(low, TEXTS_AT_ONCE) for batch in batches for low in range(0, len(batch), TEXTS_AT_ONCE))
            for batch in parts:
                tokens, edges = encoder.columns(batch.column(1))
                tokens = np.insert(tokens, edges[1:], END_ID)
                edges = (edges + np.arange(len(edges))).tolist()
                rows: list[tuple] = []
                for key, first, last in zip(batch.column(0).to_pylist(), edges[:-1], edges[1:], strict=True):
                    for at in range(first, last, limit):
                        part = tokens[at : min(at + limit, last)]
                        rows.append((key, (at - first) // limit, at - first, len(part), zlib.crc32(part)))
                columns = list(zip(*rows, strict=True)) or [()] * 5
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                edges = np.cumsum([0, *columns[3]], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(edges), pa.array(tokens.view("<i4")))
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, k) for c, k in zip(columns, kinds, strict=True)), ids], ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
                )

    return documents.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(cut, _PIECES)


def _exact_fill(counts: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths that add up to the gap, longest first."""
    if gap < len(counts) and counts[gap]:
        return (gap,)

    def pair(total: int, top: int) -> tuple[int, int] | None:
        first = np.arange(min(total - 1, top), (total - 1) // 2, -1)
        if not len(first):
            return None
        good = np.flatnonzero((counts[first] > 0) & (counts[total - first] > (first * 2 == total)))
        return (int(first[good[0]]), int(total - first[good[0]])) if len(good) else None

    top = len(counts) - 1
    if two := pair(gap, top):
        return two
    for first in np.flatnonzero(counts[: gap - 1])[::-1]:
        counts[first] -= 1
        rest = pair(gap - int(first), int(first))
        counts[first] += 1
        if rest:
            return (int(first), *rest)
    return None


def packing_plan(counts: np.ndarray, limit: int = LIMIT) -> list[tuple[tuple[int, ...], int]]:
    """(lengths in a sequence, number of such sequences) that use up all counts by length."""
    counts, plan = counts.astype(np.int64).copy(), []
    longest = len(counts) - 1
    while True:
        while longest and not counts[longest]:
            longest -= 1
        if not longest:
            return plan
        chosen, gap = [longest], limit - longest
        counts[longest] -= 1
        while gap:
            if fill := _exact_fill(counts, gap):
                chosen += fill
                for length in fill:
                    counts[length] -= 1
                break
            fitting = np.flatnonzero(counts[: gap + 1])
            if not len(fitting):
                break
            chosen.append(int(fitting[-1]))
            counts[chosen[-1]] -= 1
            gap -= chosen[-1]
        lengths, uses = np.unique(chosen, return_counts=True)
        more = int((counts[lengths] // uses).min())
        counts[lengths] -= more * uses
        plan.append((tuple(chosen), more + 1))


def pack_pieces(pieces: DataFrame, limit: int = LIMIT) -> DataFrame:
    """The pieces with sequence_id and offset, in as few sequences as the plan finds.

    ``pieces`` needs doc_id, piece and length and is read several times, so it
    should be a written table.  An empty table gives no rows.
    """
    spark = pieces.sparkSession
    blocked = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_BLOCKS)))
    per_block = blocked.groupBy("length", "block").agg(F.count("*").alias("rows"))
    # At most `limit` rows, one per length.
    counts = np.zeros(limit + 1, np.int64)
    for length, rows in per_block.groupBy("length").agg(F.sum("rows")).collect():
        counts[length] = rows
    places, first_sequence, used = [], 0, np.zeros(limit + 1, np.int64)
    for lengths, times in packing_plan(counts, limit):
        offset = 0
        for length in lengths:
            places.append((length, int(used[length]), first_sequence, offset))
            used[length] += times
            offset += length
        first_sequence += times
    slots = spark.createDataFrame(places, "length bigint, from_rank bigint, first_sequence bigint, offset bigint")
    slots = slots.groupBy("length").agg(F.sort_array(F.collect_list(F.struct("from_rank", "first_sequence", "offset"))).alias("slots"))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_block.select("length", "block", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rank_before"))
    inside = Window.partitionBy("length", "block").orderBy("doc_id", "piece")
    ranked = blocked.withColumn("rank", F.row_number().over(inside) - 1).join(starts, ["length", "block"])
    rank = F.col("rank") + F.col("rank_before")
    # The plan is bounded by the number of lengths, whatever the number of pieces.
    return (
        ranked.withColumn("rank", rank)
        .join(F.broadcast(slots), "length")
        .withColumn("slot", F.element_at(F.filter("slots", lambda s: s["from_rank"] <= F.col("rank")), -1))
        .withColumn("sequence_id", F.col("slot.first_sequence") + F.col("rank") - F.col("slot.from_rank"))
        .withColumn("offset", F.col("slot.offset"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(documents: DataFrame, tokenizer: str | None = None, limit: int = LIMIT) -> DataFrame:
    """Tokenise, cut and pack documents; ``tokenizer`` defaults to the file in ``TOKENIZER_DIR``.

    A sequence is the ``ids`` of its pieces, joined by ``offset``.
    """
    return pack_pieces(staged(token_pieces(documents, tokenizer or _tokenizer(), limit), "token-pieces"), limit)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Places and digests of all documents packed into sequences of at most 2048 tokens."""
    pieces = token_pieces(read_table(spark, folder, "documents"), _tokenizer()).drop("ids")
    return pack_pieces(staged(pieces, "token-pieces"))
