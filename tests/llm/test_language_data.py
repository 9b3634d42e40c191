"""Operators that prepare text for language models, against plain versions on small tables.

All texts, addresses and numbers are made up for these tests.
"""

from __future__ import annotations

import math
import os
import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wxledger.llm import boosting, fingerprints, language, mixing, near_duplicates, ngram_model, packing, personal_data, quality, search, sharding

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size int, _copy int"
WORDS = [f"w{i}" for i in range(300)]


def table(spark, texts, source="a"):
    """Documents with these texts, and columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", source, len(t or ""), 7, 7) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    bodies = [" ".join(rng.choices(WORDS, k=rng.randint(1, 120))) for _ in range(60)]
    changed = [b.replace("w1 ", "other ", 1) for b in bodies[:20]]
    return [*bodies, *changed, bodies[0], bodies[0].upper(), None, "", " \n", "one", "word " * 30_000]


def runs(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def linked_groups(texts, size=5, percent=80):
    """Set size and smallest linked id of each text, from comparing all pairs."""
    sets = [runs(t, size) for t in texts]
    group = list(range(len(texts)))
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= percent * len(a | b)]
    before = None
    while group != before:
        before = list(group)
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


def found_groups(spark, texts):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.group_near_duplicates(table(spark, texts)).collect()}


def test_near_duplicate_groups_match_brute_force(spark, texts):
    assert found_groups(spark, texts) == linked_groups(texts)
    assert near_duplicates.group_near_duplicates(table(spark, [])).count() == 0


def test_groups_of_texts_that_share_passages(spark):
    rng = random.Random(5)
    passage = rng.choices(WORDS, k=60)
    alike = [" ".join([*passage, *rng.choices(WORDS, k=40)]) for _ in range(40)]
    growing = [" ".join(WORDS[:k]) for k in (10, 11, 13, 20, 24, 29, 60, 73, 90, 200, 300)]
    texts = [*alike, *growing, alike[3] + " end", alike[7] + " end of it"]
    assert found_groups(spark, texts) == linked_groups(texts)


def test_one_row_of_each_group_is_kept(spark):
    first, second, third = (" ".join(WORDS[i : i + 40]) for i in (0, 100, 200))
    rows = [(1, first), (2, first), (2, second), (3, third), (3, third), (None, third), (None, "no id"), (None, "no id"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    assert sorted(kept, key=repr) == sorted([(1, first), (2, second), (3, third), (None, "no id"), (4, None)], key=repr)


def test_fingerprints_estimate_similarity(texts):
    packed = fingerprints.pack_fingerprints(pa.array(texts))
    assert packed[0] == packed[80] and packed[82] == packed[83] == packed[84]
    likeness = fingerprints.agreement(packed[:20], packed[60:80]).to_numpy()
    true = [len(runs(a, 5) & runs(b, 5)) / len(runs(a, 5) | runs(b, 5)) for a, b in zip(texts[:20], texts[60:80], strict=True)]
    assert np.abs(likeness - true).max() < 0.12


def test_mix_comes_near_its_targets(spark, texts):
    rows = table(spark, texts[:60], "a").unionByName(table(spark, texts[:30], "b")).unionByName(table(spark, [*texts[:30], None], None))
    rows = rows.withColumn("doc_id", F.col("doc_id") + 100 * F.ascii(F.coalesce("source", F.lit("z"))))
    mixed = mixing.mix_sources(rows).toPandas()
    taken = (mixed["copies"] * mixed["size"]).groupby(mixed["source"].fillna("none")).sum()
    target = mixed.groupby(mixed["source"].fillna("none"))["target"].first()
    assert (taken - target).abs().max() <= 60 and mixed["copies"].max() <= 2
    assert math.isclose(target.sum(), 1.5 * mixed["size"].sum())
    again = mixing.repeat_documents(rows)
    assert again.columns == rows.columns and again.count() == mixed["copies"].sum()
    assert mixing.mix_sources(table(spark, [])).count() == 0


def test_shards_are_contiguous_and_near_equal(spark, texts):
    got = sharding.shard_by_bytes(table(spark, texts[:82] + [None]), shards=4).toPandas().sort_values("doc_id")
    assert got["shard"].is_monotonic_increasing and len(got) == 83
    sizes = got.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= 2 * got["size"].max()
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard")["slot"])
    assert sharding.shard_by_bytes(table(spark, [])).count() == 0


def test_packing_places_every_token_once(spark, texts):
    got = packing.pack_documents(table(spark, texts), limit=256).toPandas().sort_values(["sequence_id", "offset"])
    ends = got.groupby("sequence_id")["length"].cumsum()
    assert (ends - got["length"] == got["offset"]).all() and ends.max() <= 256
    assert got["sequence_id"].nunique() <= 1.02 * got["length"].sum() / 256 + 1
    encoder = packing.WordEncoder(open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8").read())
    body = "It's 12,5 Été\n\n<x> é ok. İ."
    whole = encoder.tokenizer.encode(body, add_special_tokens=False).ids
    assert encoder.ids(body) == np.array(whole, "<u4").tobytes()
    assert packing.pack_documents(table(spark, [])).count() == 0


def test_sequences_hold_the_tokens_of_their_documents(spark, texts):
    got = corpus_pipeline.pack_into_sequences(spark, table(spark, texts), "").toPandas().sort_values(["doc_id", "piece"])
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    assert [len(ids) for ids in got["ids"]] == got["length"].tolist()
    for doc_id, own in got.groupby("doc_id")["ids"]:
        assert np.concatenate(own.tolist()).tolist() == [*np.frombuffer(encoder.ids(texts[doc_id] or ""), "<u4").tolist(), packing.END_ID]


def test_packing_lets_go_of_remembered_words(monkeypatch):
    monkeypatch.setattr(packing, "KEPT_SECONDS", 0.2)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    with packing._encoder(definition) as first:
        first.learn(["word"])
    with packing._encoder(definition) as second:
        time.sleep(0.4)
        assert second is first and packing._ENCODERS
    time.sleep(0.6)
    assert not packing._ENCODERS


def test_packing_plan_uses_all_counts():
    counts = np.zeros(101, int)
    counts[[100, 60, 40, 30, 10, 7]] = [3, 50, 20, 33, 90, 11]
    plan = packing.packing_plan(counts, 100)
    used = Counter()
    for lengths, times in plan:
        assert sum(lengths) <= 100
        used.update({length: n * times for length, n in Counter(lengths).items()})
    assert used == {i: c for i, c in enumerate(counts) if c}


def test_personal_data_is_found_and_redacted(spark):
    body = "É mail jo.é@ex.example.org or 4111 1111 1111 1111, +1 (555) 010-9999 at 10.0.0.255 not 10.0.0.256 v 1.2.3"
    found = {(personal_data.KINDS[k], body[s:e]) for s, e, k in personal_data.strict_spans(body)}
    assert found == {("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"), ("ip", "10.0.0.255")}
    docs = table(spark, [body, None, "", "clean"])
    redacted = [r.text for r in personal_data.redact(docs, personal_data.fit_spans(docs)).orderBy("doc_id").collect()]
    assert redacted[1:] == [None, "", "clean"] and "4111" not in redacted[0] and "[IP]" in redacted[0]


def test_phone_numbers_without_country_code_are_redacted(spark):
    rng = random.Random(5)
    number = lambda: f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    known = [f"call +1 {number()} now" if i % 2 else f"call 10.{i}.{rng.randint(10, 99)}.{rng.randint(100, 255)} now" for i in range(10, 90)]
    docs = table(spark, [*known, f"call {number()} now", f"call +1 {number()} 190.137.223.204 now"])
    redacted = [r.text for r in personal_data.redact(docs, personal_data.fit_spans(docs)).orderBy("doc_id").collect()]
    assert redacted[-2:] == ["call [PHONE] now", "call [PHONE] [IP] now"]
    assert set(redacted[:-2]) == {"call [PHONE] now", "call [IP] now"}


def test_rare_personal_data_is_learned(spark):
    rng = random.Random(6)
    numbers = [f"paid with {rng.randint(10**15, 10**16 - 1)} today" for _ in range(300)]
    docs = table(spark, [*(f"nothing to find in {i}" for i in range(20_000)), *numbers])
    model = personal_data.fit_spans(docs, "text", 20)
    assert personal_data.KINDS.index("card") in model.thresholds


def test_thresholds_come_from_all_examples(spark):
    """A few valid numbers stand where others are invalid; the share to accept is of all valid ones, however little they weigh."""
    rng = random.Random(7)
    numbers = [str(rng.randint(10**15, 10**16 - 1)) for _ in range(6000)]
    valid, others = ([n for n in numbers if personal_data.luhn(n) == passes] for passes in (True, False))
    texts = [*(f"paid {n}" for n in valid[:376]), *(f"item 12345: {n}" for n in [*valid[376:400], *others[:400]])]
    model = personal_data.fit_spans(table(spark, texts), "text", 20)
    rows = np.array([row for text in texts for row in personal_data.examples(text) if row[2] and row[-1]])
    scores = boosting.predict(model.trees, rows[:, :-1])
    assert math.isclose(model.thresholds[2], np.quantile(scores, 0.05), abs_tol=2e-6)
    assert np.quantile(scores, 0.05) < np.quantile(scores, 0.07) - 0.1


def test_trees_from_a_table_equal_those_from_memory(spark):
    rng = np.random.default_rng(2)
    rows = rng.integers(0, 90, (800, 3)).astype(float)
    labels = (rows[:, 0] + rng.normal(0, 20, 800) > rows[:, 1]).astype(float)
    cuts = np.stack([boosting.cut_points(*np.unique(column, return_counts=True)) for column in rows.T])
    coded = [(bytearray(code.tobytes()), float(label), 1.0) for code, label in zip(boosting.code_rows(rows, cuts), labels, strict=True)]
    found = boosting.fit_trees_on_table(spark.createDataFrame(coded, "codes binary, label double, weight double"), cuts, trees=4)
    assert np.allclose(boosting.predict(found, rows), boosting.predict(boosting.fit_trees(rows, labels, trees=4), rows), atol=1e-4)


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-50, 50, (300, 10))
    vectors[7] = vectors[8] = vectors[0]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, vector array<bigint>")
    got = search.top_k(frame, frame.where("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id"))
    expected = set()
    for q in range(0, 300, 50):
        scores = sorted((-int(vectors[q] @ vectors[i]), i) for i in range(300) if i != q)[:5]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, start=1)}
    assert {tuple(r) for r in got.collect()} == expected


def test_ngram_scores(spark, texts):
    docs = table(spark, texts[:80] + [None])
    got = ngram_model.score_texts(docs, F.col("doc_id") % 5 == 0).toPandas().set_index("doc_id")
    tokens = {i: [*(t or "").lower().split(), None] for i, t in enumerate(texts[:80] + [None])}
    counts = Counter(w for i, t in tokens.items() if i % 5 for w in t)
    total = sum(counts.values()) + len(counts) + 1
    assert all(math.isclose(got.base_score[i], sum(math.log10((counts[w] + 1) / total) for w in t)) for i, t in tokens.items())
    assert got.score.sum() > got.base_score.sum()
    assert ngram_model.score_texts(table(spark, []), F.lit(False)).count() == 0


def test_ngram_scores_do_not_depend_on_chunks(spark, texts):
    docs = table(spark, texts[:80])
    scores = [ngram_model.score_texts(docs.repartition(n), F.lit(False)).toPandas().sort_values("doc_id")["score"].to_numpy() for n in (1, 60)]
    assert np.allclose(*scores, rtol=1e-9)


@pytest.mark.parametrize("parts", [4, 7])
def test_ngram_counts_do_not_depend_on_levels(spark, texts, monkeypatch, parts):
    rows = table(spark, texts[:80]).select("doc_id", "text", (F.col("doc_id") % 3 > 0).alias("trained")).repartition(9, "doc_id")
    chunks = ngram_model.staged(ngram_model.chunk_texts(rows), "test-chunks")

    def counts():
        found = {}
        rows = ngram_model.count_ngrams(chunks, parts).orderBy("chunk", "part").collect()
        for r in rows:
            words, pairs = found.setdefault(r.chunk, ([], []))
            words += ngram_model.unpack(r.words).tolist()
            pairs += ngram_model.unpack(r.pairs).tolist()
        return found, sum(r.distinct for r in rows), len(rows)

    direct, distinct, sent = counts()
    monkeypatch.setattr(ngram_model, "FAN_OUT", 2)
    levels, also, fewer = counts()
    assert levels == direct and also == distinct and fewer < sent == parts * len(direct)


def test_frequent_contexts_have_levels_of_their_own():
    levels = ngram_model._level(np.array([0, 1, 2, 1024, 2048, 1 << 20, 1 << 40]))
    assert levels.tolist() == [0, 1, 2, 11, 12, 21, 41] and levels.max() < ngram_model.LEVELS


def test_rare_languages_are_learned(spark):
    docs = table(spark, [f"some common words {i}" for i in range(2000)] + [f"żółć gęślą jaźń {i}" for i in range(3)])
    model = language.fit_languages(docs.withColumn("lang", F.when(F.col("doc_id") < 2000, "en").otherwise("pl")), fit_rows=50)
    assert model.predict(pa.array(["common words", "gęślą jaźń"]))[0] == ["en", "pl"]


def test_classifiers_on_held_out_texts(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    folder = f"{data_root}/sf0.01"
    found = language.document_languages(spark, folder).join(documents.select("doc_id", "lang"), "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = quality.document_quality(spark, folder).join(labels, "doc_id").where("held_out")
    assert judged.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95


def test_no_labelled_texts_give_no_language(spark):
    docs = table(spark, ["some words", None]).withColumn("lang", F.lit(None).cast("string"))
    model = language.fit_languages(docs)
    assert [tuple(r.found) for r in docs.select(language.identify(F.col("text"), model).alias("found")).collect()] == [("und", 0.0, True)] * 2


def test_stages_keep_columns_with_their_own_names(spark):
    docs = table(spark, [" ".join(WORDS[:40]), " ".join(WORDS[100:140])]).withColumns({name: F.lit(name) for name in ("_score", "_key", "_statistics")})
    model = quality.RuleModel(2.0, [])
    assert quality.score_quality(docs, model).drop("score").columns == docs.columns
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(kept.collect()) == sorted(docs.collect())


def test_vectors_of_other_lengths_take_no_part(spark):
    rows = [(0, [1, 2]), (1, []), (2, [3, 4]), (3, [5, 6, 7])]
    frame = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    got = search.top_k(frame, frame.withColumnRenamed("vec_id", "query_id")).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 2, 11), (2, 1, 0, 11)]


def test_packed_ids_are_those_of_whole_texts(texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    odd = [*(t or "" for t in texts), "It's 12,5 Été\n\n<x> é ok. İ.", "A.. b,. \tc\u00a0d e\u0301 \u0301f 漢字, x,y."]
    odd += ["", "Don't stop### Été!?, <b>Bold</b>... ΟΔΟΣ, x' a<|endoftext|>, A<|ENDOFTEXT|> n~= (1)"]  # made up
    encoder.learn(word for text in odd for word in encoder.words(text))
    ids, edges = encoder.columns(pa.array([*odd, None]))
    for text, first, last in zip([*odd, ""], edges[:-1], edges[1:], strict=True):
        whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.ids(text) == np.array(whole, "<u4").tobytes()
        assert ids[first:last].tolist() == whole


def test_words_that_differ_in_case_or_marks_are_encoded_once():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    encoder.columns(pa.array(["Word word, WORD### word?!"]))  # made up
    assert sum("word" in known.lower() for known in encoder) == 1
