"""Mined phrases against plain counting.  All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from wxledger.llm import collocations


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def plain_phrases(rows, limit):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, own in counts.items():
        found = []
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= 10}
        absorbed = {inner for p, a in candidates.items() if len(p) == 3 for inner in (p[:2], p[1:]) if 100 * a >= 50 * own[inner]}
        for phrase, a in candidates.items():
            if phrase in absorbed:
                continue
            cuts = [(1_000_000 * a * a // (own[phrase[:k]] * own[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(phrase).encode(), own[phrase[:k]], own[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:limit], start=1):
            out.add((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return out


def corpus():
    rng = random.Random(4)
    words = [f"W{i}" for i in range(40)] + ["É", "Étude", "a|b", " x"]
    fixed = ["New York City", "ad hoc", "in spite of", "É É É"]
    rows = []
    for i in range(700):
        parts = [rng.choice(fixed) if rng.random() < 0.2 else rng.choice(words[: rng.choice([4, 44])]) for _ in range(rng.randint(0, 40))]
        rows.append((" ".join(p + rng.choice(["", "", "", ".", ",", "\n", "\t"]) for p in parts), rng.choice(["en", "de", "en", None, "two words"])))
    return [*rows, (None, "en"), ("", None), ("word " * 30_000, "en"), *[rows[0]] * 12]


@pytest.mark.parametrize("limit", [2000, 15])
def test_phrases_match_plain_counting(spark, limit):
    rows = corpus()
    docs = spark.createDataFrame([(*row, 7, "w") for row in rows], "text string, lang string, n int, w0 string").repartition(3)
    got = [tuple(r) for r in collocations.mine_phrases(docs, limit).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_phrases(rows, limit)


def test_words_are_counted_a_megabyte_at_a_time():
    texts = ["word " * 20_000] * 40  # 4 MB
    flows = [flow for flow, _ in collocations._flows(pa.record_batch([pa.array(texts), pa.array(["en"] * 40)], ["text", "lang"]))]
    assert sum(len(flow.words) for flow in flows) == 800_000
    assert max(len(flow.data) for flow in flows) <= 1.1 * 2**20


def test_no_texts_give_no_phrases(spark):
    assert collocations.mine_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0
