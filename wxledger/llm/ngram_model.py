"""Scoring texts with a word bigram model smoothed by deleted interpolation.

The probability of a word after another mixes three estimates: how often it
follows that word, how often it occurs at all, and an even share.  The mixture
depends on how often the preceding word was seen, and is learned by
expectation-maximisation on counts from which each token has been deleted.

Counts cover the whole corpus and never meet in one place.  Texts are hashed in
chunks of some megabytes.  A chunk sends each of its distinct words and pairs
once, packed by hash range; a range adds up the counts of all chunks and returns
each chunk the totals of its own words and pairs, in order.  In large corpora this
goes through several levels, so that the rows sent grow with the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxledger.llm.staging import staged
from wxledger.llm.text import hash_words, mix, slices, text_bytes
from wxledger.sources.tables import read_table

CHUNK_BYTES = 6 << 20
RANGE_TOKENS = 3_000_000
FAN_OUT = 4096  # ranges that one chunk addresses; packets still hold hundreds of keys
LEVELS = 64  # one for each power of two that a count can reach
_END = np.uint64(0x5BF03635F0A5B1E9)
_PAIR_BITS = np.uint64(16)
_CHUNKS = "chunk bigint, ids array<bigint>, trained array<boolean>, tokens array<int>, words binary, order binary, trained_tokens bigint"
_PACKETS = "chunk bigint, part int, words binary, word_counts binary, pairs binary, pair_counts binary"
_TOTALS = "chunk bigint, part int, words binary, pairs binary, distinct bigint"
_SCORES = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"


def pack(values: np.ndarray) -> bytes:
    """Compress whole numbers; high bytes, mostly zero, are kept apart from low ones."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], size * 8, "zstd", asbytes=True), np.uint8) if size else np.zeros(0, np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view("<u8").reshape(size)


def _steps(values: np.ndarray) -> np.ndarray:
    return np.diff(values, prepend=np.uint64(0))


def chunk_texts(documents: DataFrame) -> DataFrame:
    """Texts as positions in their chunk's list of distinct words; each ends with an end token."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            data, starts = text_bytes(batch.column(1))
            for low, high in slices(starts, CHUNK_BYTES):
                hashes, tokens = [], []
                for a, b in slices(starts[low : high + 1]):
                    own = starts[low + a : low + b + 1]
                    words = hash_words(data[own[0] : own[-1]], own - own[0], lower=True)
                    hashes.append(np.insert(words.hashes, words.first[1:], _END))
                    tokens.append(words.counts + 1)
                flow, counts = np.concatenate(hashes), np.concatenate(tokens)
                words, order = np.unique(flow, return_inverse=True)
                trained = batch.column(2).slice(low, high - low)
                row = [
                    pa.array([number], pa.int64()),
                    pa.array([batch.column(0).slice(low, high - low).to_pylist()], pa.list_(pa.int64())),
                    pa.array([trained.to_pylist()], pa.list_(pa.bool_())),
                    pa.array([counts], pa.list_(pa.int32())),
                    pa.array([pack(_steps(words))], pa.binary()),
                    pa.array([pack(order)], pa.binary()),
                    pa.array([int(counts[np.asarray(trained)].sum())], pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(row, ["chunk", "ids", "trained", "tokens", "words", "order", "trained_tokens"])
                number += 1

    return documents.mapInArrow(chunks, _CHUNKS)


def _open(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words, each token's place among them, distinct pairs, each token's pair, its context and its text."""
    words, order = np.cumsum(unpack(row["words"])), unpack(row["order"]).astype(np.int64)
    text = np.repeat(np.arange(len(row["tokens"])), row["tokens"])
    # The context of a text's first word is the end of another.
    before = np.concatenate([[np.searchsorted(words, _END)], order[:-1]])
    pairs, pair = np.unique(mix(words[before] * np.uint64(3) + words[order]) >> _PAIR_BITS, return_inverse=True)
    return words, order, pairs, pair, before, text


def _parts(keys: np.ndarray, bits: int, parts: int) -> np.ndarray:
    """The hash range of each key; ascending keys have ascending ranges."""
    return ((keys >> np.uint64(bits - 24)) * np.uint64(parts) >> np.uint64(24)).astype(int)


def _cut(keys: np.ndarray, counts: np.ndarray, bits: int, ranges: range, parts: int) -> tuple[list[bytes], list[bytes]]:
    """Ascending keys and their counts, packed for each of these hash ranges out of ``parts``."""
    cuts = np.searchsorted(_parts(keys, bits, parts), np.arange(ranges.start, ranges.stop + 1))
    spans = list(zip(cuts[:-1], cuts[1:], strict=True))
    return [pack(_steps(keys[a:b])) for a, b in spans], [pack(counts[a:b]) for a, b in spans]


def _packets(sender: int, ranges: range, columns: list[list[bytes]]) -> pa.RecordBatch:
    arrays = [pa.array([sender] * len(ranges), pa.int64()), pa.array(ranges, pa.int32()), *(pa.array(c, pa.binary()) for c in columns)]
    return pa.RecordBatch.from_arrays(arrays, ["chunk", "part", "words", "word_counts", "pairs", "pair_counts"])


def _merged(table: pa.Table, kind: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys of all packets, their summed counts, each key's place among them, and where packets end."""
    keys = [np.cumsum(unpack(x.as_py())) for x in table[f"{kind}s"]]
    counts = np.concatenate([unpack(x.as_py()) for x in table[f"{kind}_counts"]])
    known, place = np.unique(np.concatenate(keys), return_inverse=True)
    return known, np.bincount(place, counts, len(known)).astype(np.int64), place, np.cumsum([len(k) for k in keys])[:-1]


def _answers(table: pa.Table, totals: list[list[bytes]], distinct: int) -> pa.Table:
    # The number of distinct trained words stands on one of the rows.
    firsts = [distinct] + [0] * (len(table) - 1)
    return pa.table([table["chunk"], table["part"], *(pa.array(t, pa.binary()) for t in totals), pa.array(firsts, pa.int64())],
                    ["chunk", "part", "words", "pairs", "distinct"])


def _sum_packets(packets: DataFrame, senders: int, cut: int, depth: int, ranges: int) -> DataFrame:
    """Corpus counts of every packet's keys, in order; ``depth`` more cuts lead to the last ranges."""
    if not depth:

        def add(table: pa.Table) -> pa.Table:
            out, distinct = [], 0
            for kind in ("word", "pair"):
                _, total, place, ends = _merged(table, kind)
                distinct = distinct if out else int((total > 0).sum())
                out.append([pack(x) for x in np.split(total[place], ends)])
            return _answers(table, out, distinct)

        return packets.groupBy("part").applyInArrow(add, _TOTALS)

    teams = ceil(senders / cut)

    def merge(table: pa.Table) -> pa.Table:
        part, team = table["part"][0].as_py(), table["team"][0].as_py()
        finer, columns = range(part * cut, (part + 1) * cut), []
        for kind, bits in (("word", 64), ("pair", 48)):
            known, total, _, _ = _merged(table, kind)
            columns += _cut(known, total, bits, finer, ranges * cut)
        return pa.Table.from_batches([_packets(team, finer, columns)])

    def hand_back(left: pa.Table, right: pa.Table) -> pa.Table:
        right, out = right.sort_by("part"), []
        for kind in ("word", "pair"):
            _, _, place, ends = _merged(left, kind)
            total = np.concatenate([unpack(x.as_py()) for x in right[f"{kind}s"]])
            out.append([pack(x) for x in np.split(total[place], ends)])
        return _answers(left, out, sum(right["distinct"].to_pylist()))

    packets = staged(packets.withColumn("team", F.pmod(F.xxhash64("chunk"), F.lit(teams))), "ngram-packets")
    merged = packets.groupBy("part", "team").applyInArrow(merge, _PACKETS)
    totals = staged(_sum_packets(merged, teams, cut, depth - 1, ranges * cut), "ngram-sums")
    of_team = totals.withColumns({"of": F.floor(F.col("part") / cut).cast("int"), "team": F.col("chunk")})
    return packets.groupBy("part", "team").cogroup(of_team.groupBy("of", "team")).applyInArrow(hand_back, _TOTALS)


def count_ngrams(chunks: DataFrame, parts: int) -> DataFrame:
    """For each chunk and hash range, the corpus counts of the chunk's words and pairs, in order.

    There are at least ``parts`` ranges in the end.  A chunk addresses ``FAN_OUT``
    at most: where more are needed, ranges are cut again level by level, and as
    many chunks as a range was cut into are merged before each further cut.  So
    packets neither shrink nor outnumber the texts as the corpus grows.
    """
    depth = 1
    while FAN_OUT**depth < parts:
        depth += 1
    cut = next(n for n in range(1, FAN_OUT + 1) if n**depth >= parts)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                words, order, pairs, pair, _, text = _open(row)
                trained = np.array(row["trained"])[text]
                columns = []
                for keys, of, bits in ((words, order, 64), (pairs, pair, 48)):
                    columns += _cut(keys, np.bincount(of[trained], minlength=len(keys)), bits, range(cut), cut)
                yield _packets(row["chunk"], range(cut), columns)

    senders = chunks.count() if depth > 1 else 0
    return _sum_packets(chunks.mapInArrow(send, _PACKETS), senders, cut, depth - 1, cut)


def _estimates(row: dict, totals: pa.Table) -> tuple[np.ndarray, ...]:
    """Corpus counts of each token's pair, context and word, and the token's text."""
    _, order, _, pair, before, text = _open(row)
    by_part = totals.sort_by("part")
    words, pairs = (np.concatenate([unpack(x.as_py()) for x in by_part[k]]).astype(np.int64) for k in ("words", "pairs"))
    return pairs[pair], words[before], words[order], text


def _level(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(context, 1)).astype(int) + (context > 0), LEVELS - 1)


def learn_mixture(chunks: DataFrame, totals: DataFrame, tokens: int, distinct: int) -> np.ndarray:
    """Weights of the pair, word and even estimates for each level of context frequency.

    Learned from all trained texts.  Each token is deleted from the counts that
    predict it.  Estimates are gathered in cells of about 10 % width, so their
    number does not grow with the texts.  A level without examples takes the
    weights of the one below.
    """

    def cells(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0] if len(left) else None
        found: tuple = (np.zeros((0, 3), int), np.zeros(0, int))
        if row:
            pair, context, word, text = _estimates(row, right)
            own = np.array(row["trained"])[text]
            pair, context, word = pair[own] - 1, context[own] - 1, word[own] - 1
            scale = lambda x: np.round(24 * np.log2(np.maximum(x, 1e-12)) / 4).astype(int)
            keys = np.stack([_level(context), scale(pair / np.maximum(context, 1)), scale(word / max(tokens - 1, 1))], axis=1)
            found = np.unique(keys, axis=0, return_counts=True)
        return pa.table([*(pa.array(found[0][:, i], pa.int64()) for i in range(3)), pa.array(found[1], pa.int64())], ["level", "pair", "word", "n"])

    joined = chunks.groupBy("chunk").cogroup(totals.groupBy("chunk")).applyInArrow(cells, "level bigint, pair bigint, word bigint, n bigint")
    table = np.array(sorted(map(tuple, joined.groupBy("level", "pair", "word").agg(F.sum("n")).collect())), float).reshape(-1, 4)
    weights = np.full((LEVELS, 3), 1 / 3)
    for level in range(LEVELS):
        own = table[table[:, 0] == level]
        if not len(own):
            weights[level] = weights[max(level - 1, 0)]
            continue
        chances = np.column_stack([np.exp2(own[:, 1:3] / 6), np.full(len(own), 1 / (distinct + 1))])
        for _ in range(100):
            share = chances * weights[level]
            share *= (own[:, 3] / share.sum(axis=1))[:, None]
            # One token's worth of each estimate keeps every weight above zero.
            weights[level] = (share.sum(axis=0) + 1) / (share.sum() + 3)
    return weights


def score_texts(documents: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text with a model learned from those that are not held out.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens seen
    in training), train_tokens, base_score (add-one unigram model) and score (log10
    probability under the interpolated model).  A null text is an empty one.  An
    empty table gives no rows.
    """
    rows = documents.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"), (~F.coalesce(held_out, F.lit(False))).alias("trained"))
    chunks = staged(chunk_texts(rows), "ngram-chunks")
    every, tokens = chunks.agg(F.sum(F.aggregate("tokens", F.lit(0).cast("long"), lambda a, x: a + x)), F.sum("trained_tokens")).first()
    tokens = tokens or 0
    totals = staged(count_ngrams(chunks, max(1, ceil((every or 0) / RANGE_TOKENS))), "ngram-totals")
    distinct = totals.agg(F.sum("distinct")).first()[0] or 0
    weights = learn_mixture(chunks, totals, tokens, distinct)

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0]
        pair, context, word, of = _estimates(row, right)
        mixed = weights[_level(context)]
        chance = mixed[:, 0] * pair / np.maximum(context, 1) + mixed[:, 1] * word / max(tokens, 1) + mixed[:, 2] / (distinct + 1)
        size = len(row["ids"])
        sums = [np.bincount(of, w, size) for w in (word > 0, np.log10((word + 1) / (tokens + distinct + 1)), np.log10(chance))]
        return pa.table(
            [pa.array(row["ids"], pa.int64()), pa.array([not t for t in row["trained"]]), pa.array(row["tokens"], pa.int64()),
             pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2])],
            ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"],
        )

    scored = chunks.groupBy("chunk").cogroup(totals.groupBy("chunk")).applyInArrow(score, _SCORES)
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Bigram and unigram scores of every document, learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(read_table(spark, folder, "documents"), held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
