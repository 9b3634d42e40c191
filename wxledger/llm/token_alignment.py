"""Aligning the tokens of a byte-level tokenizer with those of a piece tokenizer.

Both tokenizers cut a text before a blank or line feed that stands alone between
two words, and between a plain letter and a mark.  Texts are split there and each
distinct unit is encoded once, many in one call.  Character offsets of the one and
byte spans of the other tell which unit a token belongs to.  Inside a unit the
tokens' decoded bytes give the exact edges, also where a token ends inside a
character.  Bytes where tokens of both end cut a unit into groups, and every pair
of tokens in a group is linked.

How many documents hold a linked pair is counted over the whole corpus.  Texts are
handled in chunks of some megabytes; a chunk sends each of its distinct pairs once
and gets the pair's total back.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxledger.llm.staging import staged
from wxledger.llm.text import slices, text_bytes
from wxledger.sources.tables import read_table

CHUNK_BYTES = 2 << 20
CHUNKS_AT_ONCE = 4
CACHED_UNITS = 200_000
CACHED_LENGTH = 64
UNITS_AT_ONCE = 5_000

_CUT = re.compile(r"(?<=\S)(?=[ \n]\S)|(?<=[A-Za-z])(?=[.,;:!?*|$%&#])")
_PLAIN_UNIT = re.compile(r"[ \n]\S(?:.*\S)?", re.DOTALL)
_BLANK_PIECE = "▁"
_ID_BITS = 32
_CHUNKS = (
    "chunk bigint, ids array<bigint>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, n_links array<bigint>,"
    "groups_sha256 array<string>, text array<int>, pair array<int>, times array<bigint>, pairs array<bigint>, documents array<int>"
)
_RESULT = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"


def byte_level_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; all other bytes, in order,
    for the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def split_units(text: str) -> list[str]:
    """The text, after one blank, cut where both tokenizers always cut."""
    return _CUT.split(f" {text}")


class Aligner:
    """Aligned tokens of text units, remembered up to a bound.

    A unit is (tokens of A, tokens of B, groups, links, groups as text, linked
    pairs, times of each pair), or None if a tokenizer changes its bytes.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=pieces)
        alphabet = byte_level_alphabet()
        entries = self.a.get_vocab(with_added_tokens=True)
        self.bytes_a = [b""] * (max(entries.values()) + 1)
        for entry, number in entries.items():
            self.bytes_a[number] = bytes(alphabet[c] for c in entry)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [
            bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace(_BLANK_PIECE, " ").encode() for i, name in enumerate(names)
        ]
        self.sizes_a, self.sizes_b = (np.array([len(x) for x in entry]) for entry in (self.bytes_a, self.bytes_b))
        self.known: dict[str, tuple | None] = {}
        self.older: dict[str, tuple | None] = {}

    def units(self, wanted: list[str]) -> list[tuple | None]:
        """The aligned form of each unit."""
        found: dict[str, tuple | None] = {}
        together, alone = [], []
        for unit in wanted:
            if unit in self.known:
                found[unit] = self.known[unit]
            elif unit in self.older:
                found[unit] = self.known[unit] = self.older[unit]
            elif _BLANK_PIECE in unit:
                # A piece tokenizer reads this character as a blank, so its bytes never come back.
                found[unit] = None
            else:
                # Blanks at a text's edges, and marks, would join with those of a neighbour.
                (together if _PLAIN_UNIT.fullmatch(unit) else alone).append(unit)
        for some in [*(together[i : i + UNITS_AT_ONCE] for i in range(0, len(together), UNITS_AT_ONCE)), *([unit] for unit in alone)]:
            for unit, value in zip(some, self._align(some), strict=True):
                found[unit] = value
                if len(unit) <= CACHED_LENGTH:
                    self.known[unit] = value
        if len(self.known) > CACHED_UNITS:
            # Units that are still in use come back from the older half.
            self.older, self.known = self.known, {}
        return [found[unit] for unit in wanted]

    def _tokens(self, units: list[str], opens_char: np.ndarray, opens_byte: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and unit numbers of both tokenizers' tokens; a word in front keeps a first blank apart."""
        body = " a" + "".join(units)
        encoding = self.a.encode(body, add_special_tokens=False)
        at = np.array([start for start, _ in encoding.offsets])
        yield np.array(encoding.ids), np.searchsorted(opens_char + 2, at, "right") - 1
        pieces = self.b.encode(body[1:], return_type="proto").pieces
        at = np.array([piece.begin for piece in pieces])
        yield np.array([piece.id for piece in pieces]), np.searchsorted(opens_byte + 1, at, "right") - 1

    def _align(self, units: list[str]) -> list[tuple | None]:
        encoded = [unit.encode() for unit in units]
        widths = np.array([len(x) for x in encoded])
        opens_byte = np.cumsum(widths) - widths
        lengths = np.array([len(x) for x in units])
        opens_char = np.cumsum(lengths) - lengths
        ids, of, edges, firsts = [], [], [], []
        sound = np.ones(len(units), bool)
        for (found, unit), entries, sizes in zip(self._tokens(units, opens_char, opens_byte), (self.bytes_a, self.bytes_b), (self.sizes_a, self.sizes_b), strict=True):
            found, unit = found[unit >= 0], unit[unit >= 0]
            first = np.searchsorted(unit, np.arange(len(units) + 1))
            if b"".join(map(entries.__getitem__, found.tolist())) != b"".join(encoded):
                sound &= [b"".join(map(entries.__getitem__, found[x:y].tolist())) == own for x, y, own in zip(first[:-1], first[1:], encoded, strict=True)]
            ends = np.concatenate([[0], np.cumsum(sizes[found])])
            ids.append(found), of.append(unit), firsts.append(first)
            edges.append(ends[1:] - ends[first[unit]] + opens_byte[unit])
        if not sound.all():
            good = iter(self._align([unit for unit, whole in zip(units, sound, strict=True) if whole]) if sound.any() else ())
            return [next(good) if whole else None for whole in sound]
        cuts = np.intersect1d(*edges)
        groups = [np.searchsorted(cuts, e) for e in edges]
        pair, times, owner = self._pairs(ids, groups, np.searchsorted(opens_byte, cuts, "left") - 1)
        spans = np.searchsorted(owner, np.arange(len(units) + 1))
        texts = self._as_text(ids, groups, firsts)
        n_groups = np.diff(np.searchsorted(cuts, np.append(opens_byte, opens_byte[-1:] + widths[-1:]), "right"))
        n_links = np.diff(np.concatenate([[0], np.cumsum(times)])[spans])
        counts = np.stack([*(np.diff(first) for first in firsts), n_groups, n_links], axis=1).tolist()
        bounds, pairs, uses = (8 * spans).tolist(), pair.tobytes(), times.tobytes()
        return [
            (*own, written, pairs[x:y], uses[x:y]) for own, written, x, y in zip(counts, texts, bounds[:-1], bounds[1:], strict=True)
        ]

    @staticmethod
    def _pairs(ids: list[np.ndarray], groups: list[np.ndarray], unit_of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct linked id pairs of each group, how often each is linked, and the group's unit.

        Repeated tokens of a group are counted first, so long runs of one token don't multiply.
        """
        (a, n_a), (b, n_b) = (np.unique(g << _ID_BITS | i, return_counts=True) for g, i in zip(groups, ids, strict=True))
        group = a >> _ID_BITS
        low, high = np.searchsorted(b, group << _ID_BITS), np.searchsorted(b, (group + 1) << _ID_BITS)
        left = np.repeat(np.arange(len(a)), high - low)
        right = np.arange(len(left)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[left]
        mask = (1 << _ID_BITS) - 1
        return (a[left] & mask) << _ID_BITS | b[right] & mask, n_a[left] * n_b[right], unit_of[np.minimum(group[left], len(unit_of) - 1)]

    @staticmethod
    def _as_text(ids: list[np.ndarray], groups: list[np.ndarray], firsts: list[np.ndarray]) -> list[str]:
        """``a1,a2|b1;a3|b2,b3`` for each unit: ids of A and B in order, group by group."""
        side = np.repeat([0, 1], [len(ids[0]), len(ids[1])])
        group = np.concatenate(groups)
        order = np.lexsort((side, group))
        group, side = group[order], side[order]
        marks = np.where(np.diff(group, append=-1) != 0, ";", np.where(np.diff(side, append=-1) != 0, "|", ","))
        words = [f"{i}{mark}" for i, mark in zip(np.concatenate(ids)[order].tolist(), marks.tolist(), strict=True)]
        cuts = (firsts[0] + firsts[1]).tolist()
        return ["".join(words[x:y])[:-1] for x, y in zip(cuts[:-1], cuts[1:], strict=True)]


_ALIGNERS: dict[str, Aligner] = {}


def _aligner(byte_level: str, pieces: bytes) -> Aligner:
    """This worker's aligner for two tokenizers, kept from task to task."""
    key = hashlib.sha256(byte_level.encode() + pieces).hexdigest()
    if key not in _ALIGNERS:
        _ALIGNERS.clear()
        _ALIGNERS[key] = Aligner(byte_level, pieces)
    return _ALIGNERS[key]


def _align_chunk(aligner: Aligner, texts: list[str | None]) -> dict[str, object]:
    """Counts, digests and linked pairs of some texts."""
    cut = [split_units(text) if text else [] for text in texts]
    sizes = np.array([len(units) for units in cut])
    flow = [unit for units in cut for unit in units]
    place = {unit: i for i, unit in enumerate(dict.fromkeys(flow))}
    codes = np.fromiter(map(place.__getitem__, flow), np.int64, len(flow))
    units = aligner.units(list(place))
    owner = np.repeat(np.arange(len(texts)), sizes)
    broken = np.zeros(len(texts), bool)
    broken[owner[np.array([u is None for u in units], bool)[codes]]] = True
    codes, owner = codes[~broken[owner]], owner[~broken[owner]]
    none = (0, 0, 0, 0, "", b"", b"")
    n_a, n_b, n_groups, n_links, written, pairs, times = zip(*(u or none for u in units), strict=True) if units else ((),) * 7
    sums = [np.bincount(owner, np.array(x, float)[codes], len(texts)).astype(np.int64) for x in (n_a, n_b, n_groups, n_links)] if units else [np.zeros(len(texts), np.int64)] * 4
    ends = np.searchsorted(owner, np.arange(len(texts) + 1)).tolist()
    lines = np.array(written, object)[codes].tolist() if units else []
    digests = [hashlib.sha256(";".join(lines[x:y]).encode()).hexdigest() if x < y else "" for x, y in zip(ends[:-1], ends[1:], strict=True)]
    # Distinct units of each text, then their pairs, then the text's distinct pairs.
    own, uses = np.unique(owner << _ID_BITS | codes, return_counts=True)
    held = np.array([len(x) // 8 for x in pairs], int)
    begins = np.cumsum(held) - held
    keys, key = np.unique(np.frombuffer(b"".join(pairs), np.int64), return_inverse=True)
    code, text = own & ((1 << _ID_BITS) - 1), own >> _ID_BITS
    wide = held[code] if len(code) else np.zeros(0, int)
    from_unit = np.repeat(np.arange(len(code)), wide)
    at = np.arange(len(from_unit)) - np.repeat(np.cumsum(wide) - wide, wide) + (begins[code][from_unit] if len(code) else 0)
    links, index = np.unique(text[from_unit] << _ID_BITS | key[at], return_inverse=True)
    weights = np.bincount(index, uses[from_unit] * np.frombuffer(b"".join(times), np.int64)[at], len(links)).astype(np.int64)
    pair = links & ((1 << _ID_BITS) - 1)
    return {
        "n_a": sums[0], "n_b": sums[1], "n_groups": sums[2], "n_links": sums[3], "groups_sha256": digests,
        "text": links >> _ID_BITS, "pair": pair, "times": weights, "pairs": keys, "documents": np.bincount(pair, minlength=len(keys)),
    }


def _align_texts(documents: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    kinds = {field.split()[0]: field.split()[1] for field in re.split(r",\s*", _CHUNKS)}
    arrow = {"array<bigint>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32()), "array<string>": pa.list_(pa.string())}

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level, pieces)
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            _, starts = text_bytes(batch.column(1))
            for low, high in slices(starts, CHUNK_BYTES):
                row = _align_chunk(aligner, batch.column(1).slice(low, high - low).to_pylist())
                row["ids"] = batch.column(0).slice(low, high - low).to_pylist()
                columns = [pa.array([number], pa.int64())]
                columns += [pa.array([row[name]], arrow[kind]) for name, kind in kinds.items() if name != "chunk"]
                yield pa.RecordBatch.from_arrays(columns, list(kinds))
                number += 1

    return documents.mapInArrow(align, _CHUNKS)


def align_tokens(documents: DataFrame, byte_level: str, pieces: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token, group and link counts of every document, and how common its linked pairs are.

    ``byte_level`` is the path of a byte-level tokenizer's file (A), ``pieces`` that
    of a piece model (B), on the machine that plans the job.  Returns doc_id, n_a,
    n_b, n_groups, n_links, n_best (links whose pair is held by as many documents as
    any other pair of its A id), count_sum (over all links, the number of documents
    that hold the pair) and groups_sha256 (digest of the groups' ids).  Null and
    empty texts, and those whose bytes a tokenizer changes, have no tokens: their
    numbers are 0 and the digest is empty.  Rows with equal ids count one by one.
    """
    with open(byte_level, encoding="utf-8") as first, open(pieces, "rb") as second:
        definitions = first.read(), second.read()
    rows = documents.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    chunks = staged(_align_texts(rows, *definitions), "aligned-chunks", CHUNKS_AT_ONCE)
    held = chunks.select("chunk", F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "held"))
    held = held.select("chunk", "place", F.col("held.pairs").alias("pair"), F.col("held.documents").alias("documents"))
    totals = held.groupBy("pair").agg(F.sum("documents").alias("total")).withColumn("a", F.shiftright("pair", _ID_BITS))
    best = totals.groupBy("a").agg(F.max("total").alias("most"))
    totals = totals.join(best, "a").select("pair", "total", (F.col("total") == F.col("most")).alias("best"))
    returned = held.join(totals, "pair").select(F.col("chunk").alias("of_chunk"), "place", "total", "best")

    def finish(left: pa.Table, right: pa.Table) -> pa.Table:
        row = {name: left[name].combine_chunks().flatten().to_numpy(zero_copy_only=False) for name in left.column_names if name != "chunk"}
        total, best = np.zeros((2, len(row["pairs"])), np.int64)
        place = right["place"].to_numpy()
        total[place], best[place] = right["total"].to_numpy(), right["best"].to_numpy(zero_copy_only=False)
        sums = [np.zeros(len(row["n_a"]), np.int64) for _ in range(2)]
        for out, value in zip(sums, (best, total), strict=True):
            np.add.at(out, row["text"], row["times"] * value[row["pair"]])
        ids = left["ids"].combine_chunks().flatten()
        columns = [ids, row["n_a"], row["n_b"], row["n_groups"], row["n_links"], *sums, left["groups_sha256"].combine_chunks().flatten()]
        return pa.table([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], [f.split()[0] for f in _RESULT.split(", ")])

    return chunks.groupBy("chunk").cogroup(returned.groupBy("of_chunk")).applyInArrow(finish, _RESULT)


def token_groups(text: Column, byte_level: str, pieces: str) -> Column:
    """Aligned groups of a text: array of start, end (bytes of the text after one blank), a and b (ids).

    Null where a text has no tokens; see :func:`align_tokens`.
    """
    with open(byte_level, encoding="utf-8") as first, open(pieces, "rb") as second:
        definitions = first.read(), second.read()
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("a", pa.list_(pa.int32())), ("b", pa.list_(pa.int32()))]))

    @F.arrow_udf("array<struct<start:bigint,end:bigint,a:array<int>,b:array<int>>>")
    def groups(column: pa.Array) -> pa.Array:
        aligner, out = _aligner(*definitions), []
        for value in column:
            units = aligner.units(split_units(value.as_py())) if value.as_py() else [None]
            if None in units:
                out.append(None)
                continue
            row, at = [], 0
            for group in ";".join(unit[4] for unit in units).split(";"):
                a, b = ([int(i) for i in side.split(",")] for side in group.split("|"))
                end = at + sum(len(aligner.bytes_a[i]) for i in a)
                row.append({"start": at, "end": end, "a": a, "b": b})
                at = end
            out.append(row)
        return pa.array(out, kind)

    return groups(text)


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """All documents aligned between the two tokenizers in ``TOKENIZER_DIR``."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    documents = read_table(spark, folder, "documents")
    return align_tokens(documents, os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model"))
