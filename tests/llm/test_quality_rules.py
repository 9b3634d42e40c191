"""Text counts against plain ones, and outliers among made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from wxledger.llm import quality_rules

SCHEMA = "doc_id bigint, text string, lang string, source string, counts int, `group` string, x int"
WORD = r"[^\x20\x09-\x0D]+"


def plain_counts(text):
    text = text or ""
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def documents(spark, rows):
    return spark.createDataFrame([(i, text, lang, source, 1, "g", 2) for i, (text, lang, source) in enumerate(rows)], SCHEMA)


def test_counts_match_plain_ones(spark):
    rng = random.Random(2)
    parts = ["a", "b", "é𝔸", "a#b", "<p>", "a b a", "\n", "\n\n", " ", "\t", "\x0b", "a b c\n", " ", "."]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randint(0, 150))) for _ in range(150)]
    texts += [None, "", " ", "a", "a b", "a b c", "a a a a", "x y z x y z", "same\nsame\nsame ", "word " * 30_000, texts[0]]
    got = {r[0]: r for r in quality_rules.judge_quality(documents(spark, [(t, None, None) for t in texts])).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        counts = plain_counts(text)
        assert tuple(got[i])[1:6] == counts
        assert got[i].base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert not (got[i].base_failed and got[i].kept)
    assert quality_rules.judge_quality(documents(spark, [])).count() == 0


def test_outliers_go_and_clean_texts_stay(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 9))) for _ in range(3000)]
    rows = []
    for i in range(900):
        body = [rng.choice(words) for _ in range(rng.randint(60, 400))]
        junk = i % 5 == 0  # a fifth of every group, which would shift plain means
        if junk:
            body = [w.upper() + "!!" if i % 2 else w + "$$$" for w in body]
        rows.append((" ".join(body), ["en", None][i % 2], ["a", "b", "rare"][0 if i % 7 else 1 + (i % 14 == 0)]))
    got = {r.doc_id: r.kept for r in quality_rules.judge_quality(documents(spark, rows)).collect()}
    assert not any(got[i] for i in range(0, 900, 5))
    assert np.mean([got[i] for i in range(900) if i % 5]) > 0.99
