"""Aligned tokens of two tokenizers against a plain alignment of whole texts.  All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wxledger.llm import staging, token_alignment

SCHEMA = "doc_id bigint, text string, pair int, chunk int, total string"


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def odd_texts():
    rng = random.Random(8)
    parts = ["the", "Straße,", "naïve", "漢字", "𝔸𝔹", "don't", "12,500", "\n", "\n\n", " ", "  ", "\t", "<|endoftext|>", "<s>", "<0x0A>", "é", "\u00a0", "===", "x" * 70, "\x00", "\r\n", "ﬁ"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", " ", "\n"]) for _ in range(rng.randint(1, 30))) for _ in range(120)]
    return [*texts, None, "", " ", "\n", "a ▁ b", "▁", " lead", "trail  ", "a", texts[0], texts[0], "word " * 20_000, "=" * 5000]


def plain_groups(text, a, b, alphabet):
    """Groups of (ids of A, ids of B) from whole-text encodings and their joined bytes."""
    if not text:
        return []
    sides = []
    ids = a.encode(" " + text, add_special_tokens=False).ids
    sides.append([(i, bytes(alphabet[c] for c in a.id_to_token(i))) for i in ids])
    sides.append([(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i in b.encode(text) for p in [b.id_to_piece(i)]])
    if any(b"".join(x for _, x in side) != (" " + text).encode() for side in sides):
        return []
    ends = []
    for side in sides:
        at, own = 0, []
        for i, piece in side:
            at += len(piece)
            own.append((at, i))
        ends.append(own)
    cuts = sorted({e for e, _ in ends[0]} & {e for e, _ in ends[1]})
    groups, low = [], 0
    for cut in cuts:
        groups.append(tuple([i for e, i in own if low < e <= cut] for own in ends))
        low = cut
    return groups


def test_alignment_matches_whole_texts(spark, files):
    texts = odd_texts()
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    alphabet = token_alignment.byte_level_alphabet()
    groups = [plain_groups(t, a, b, alphabet) for t in texts]
    links = [Counter({(x, y): n * m for g in own for x, n in Counter(g[0]).items() for y, m in Counter(g[1]).items()} if len(own) == 1 else
                     (pair for g in own for pair in ((x, y) for x in g[0] for y in g[1]))) for own in groups]
    held = Counter(pair for own in links for pair in own)
    most = defaultdict(int)
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    expected = {}
    for i, (own, linked) in enumerate(zip(groups, links, strict=True)):
        joined = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in own)
        expected[i] = (
            sum(len(x) for x, _ in own), sum(len(y) for _, y in own), len(own), sum(linked.values()),
            sum(n for pair, n in linked.items() if held[pair] == most[pair[0]]), sum(n * held[pair] for pair, n in linked.items()),
            hashlib.sha256(joined.encode()).hexdigest() if own else "",
        )
    docs = spark.createDataFrame([(i, t, 1, 2, "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r[0]: tuple(r)[1:] for r in token_alignment.align_tokens(docs, *files).collect()}
    assert got == expected
    shown = docs.select("doc_id", token_alignment.token_groups(F.col("text"), *files).alias("g")).collect()
    for row in shown:
        assert [(g.a, g.b) for g in row.g or []] == groups[row.doc_id]
    assert token_alignment.align_tokens(docs.limit(0), *files).count() == 0


def test_few_chunks_are_held_at_once(spark, files, monkeypatch):
    """A reader takes in a whole row group, and a chunk may have megabytes."""
    written = []

    def staged(*args):
        written.append(staging.staged(*args))
        return written[-1]

    monkeypatch.setattr(token_alignment, "staged", staged)
    monkeypatch.setattr(token_alignment, "CHUNK_BYTES", 1)
    docs = spark.createDataFrame([(i, "two words") for i in range(9)], "doc_id bigint, text string").coalesce(1)
    token_alignment.align_tokens(docs, *files)
    groups = [pq.ParquetFile(path.removeprefix("file://")).metadata for path in written[0].inputFiles()]
    assert max(meta.row_group(i).num_rows for meta in groups for i in range(meta.num_row_groups)) <= token_alignment.CHUNKS_AT_ONCE
    assert sum(meta.num_rows for meta in groups) == 9
