"""Finding and redacting personal data: e-mail and IP addresses, card and phone numbers.

Strict formats are always found.  Beside them, generators with high recall
propose spans that may overlap one another: addresses with accented letters,
numbers with other separators or without a country code, and the like.  Boosted
trees judge each by its shape and surroundings, having learned from the strict
finds without being told which checks those pass.  As a proposal of the same
shape may well be personal although it fails a check, a kind's threshold is set
relative to what its strict finds score, not at one half.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxledger.llm.boosting import Tree, code_rows, cut_points, fit_trees_on_table, predict
from wxledger.llm.staging import staged
from wxledger.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
FIT_EXAMPLES = 10_000
KEPT_SHARE = 0.95
# Scores are told apart to a millionth, which bounds how many different ones a quantile has to count.
SCORE_STEPS = 1_000_000
TEXTS_AT_ONCE = 1000
Span = tuple[int, int]

_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match never ends inside a run of digits, so one can only begin where a run does.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){11,}+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]")

# What might be personal: (kind, pattern, least digits, most digits).
_WIDER = (
    ("email", re.compile(r"[\w.%+'-]{1,64}@[\w-]{1,63}(?:\.[\w-]{1,63}){1,8}"), 0, 99),
    ("ip", re.compile(r"(?<![\w.])\d{1,3}(?: ?\. ?\d{1,3}){3}(?![\w.]*\d)"), 4, 12),
    ("card", re.compile(r"(?<![\w])\d{3,6}(?:[ .\-/]?\d{2,6}){2,5}(?!\w)"), 12, 19),
    ("phone", re.compile(r"(?<![\w.])(?:\+\d{1,3}[ .\-/]?)?\(?\d{2,4}\)?(?:[ .\-/]\(?\d{2,4}\)?){2,4}(?![\w.]*\d)"), 9, 15),
)
_COUNTRY = re.compile(r"\+\d{1,3}[ .\-/]?")


def _digits(text: str) -> int:
    return sum("0" <= c <= "9" for c in text)


def luhn(number: str) -> bool:
    """Whether the digits pass the check of card numbers."""
    digits = [int(c) for c in reversed(number) if "0" <= c <= "9"]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def _emails(text: str) -> list[Span]:
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start, host = at, _HOST.match(text, at + 1)
        if host:
            while start > end and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                end = host.end()
                found.append((start, end))
        at = text.find("@", max(at + 1, end))
    return found


def _matches(pattern: re.Pattern[str], text: str, valid: Callable[[str], bool]) -> list[Span]:
    return [m.span() for m in pattern.finditer(text) if valid(m[0])]


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind number) of all strict finds, in code points, by start and kind."""
    if not _HINT.search(text):
        return []
    by_kind = (
        _emails(text),
        _matches(_IP, text, lambda x: all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in x.split("."))),
        _matches(_CARD, text, lambda x: 12 <= _digits(x) <= 19 and luhn(x)),
        _matches(_PHONE, text, lambda x: 9 <= _digits(x) <= 15),
    )
    found = [(start, end, kind) for kind, spans in enumerate(by_kind) for start, end in spans]
    return sorted(found, key=lambda s: (s[0], s[2], s[1]))


def candidates(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind number) of all that might be personal data; spans may overlap."""
    if not _HINT.search(text):
        return []
    return [
        (*m.span(), KINDS.index(kind))
        for kind, pattern, least, most in _WIDER
        for m in pattern.finditer(text)
        if least <= _digits(m[0]) <= most
    ]


def features(text: str, start: int, end: int, kind: int) -> list[float]:
    """Shape and surroundings of a span; none of the strict formats' own checks is among them."""
    span, before, after = text[start:end], text[max(0, start - 24) : start], text[end : end + 12]
    parts = [p for p in re.split(r"[^\w]+", span) if p]
    return [
        *(float(kind == k) for k in range(len(KINDS))),
        len(span), _digits(span) / len(span), len(parts), max(map(len, parts), default=0), len(set(span)),
        sum(c.isspace() for c in span), float(before[-1:].isspace() or not before), float(after[:1].isalnum()),
        _digits(before), _digits(after), sum(c in "=:#/\"'" for c in before[-3:] + after[:2]),
        float(bool(re.search(r"(?i)version|license|isbn|id|no\W*$", before))),
    ]


def examples(text: str) -> list[list[float]]:
    """Features of all candidates, each followed by 1 if it has a strict format by itself, else 0.

    A strict phone number also gives examples of how it would stand there without
    its country code, as written and with plain separators, as no strict format
    shows such numbers.
    """
    rows = []
    for start, end, kind in candidates(text):
        sure = (0, end - start, kind) in strict_spans(text[start:end])
        rows.append([*features(text, start, end, kind), float(sure)])
        if sure and (country := KINDS[kind] == "phone" and _COUNTRY.match(text, start)):
            before, number, after = text[max(0, start - 24) : start], text[country.end() : end], text[end : end + 12]
            for written in (number, " ".join(re.findall(r"\d+", number)), "-".join(re.findall(r"\d+", number))):
                rows.append([*features(before + written + after, len(before), len(before) + len(written), kind), 1.0])
    return rows


@dataclass
class SpanModel:
    """Trees over span features and the least score that each kind accepts."""

    trees: list[Tree] = field(default_factory=list)
    thresholds: dict[int, float] = field(default_factory=dict)

    def find(self, text: str) -> list[tuple[int, int, int, bool]]:
        """(start, end, kind number, strict) of all spans to redact, by start, kind and end."""
        strict = strict_spans(text)
        spans = [(*s, True) for s in strict]
        if self.trees:
            more = [c for c in candidates(text) if not any(s <= c[0] and c[1] <= e for s, e, _ in strict)]
            if more:
                scores = predict(self.trees, np.array([features(text, *c) for c in more]))
                spans += [(*c, False) for c, p in zip(more, scores, strict=True) if p >= self.thresholds.get(c[2], 2.0)]
        return sorted(spans, key=lambda s: (s[0], s[2], s[1]))


def fit_spans(documents: DataFrame, text: str = "text", fit_examples: int = FIT_EXAMPLES) -> SpanModel:
    """Learn from the candidates in all texts; copies of a text count once.

    A candidate with a strict format is a positive.  All positives of a kind together
    weigh at most as much as ``fit_examples`` single ones, and so do all its others, so
    that frequent kinds don't outweigh rare ones.  A kind accepts what scores at least
    as high as all but 5 % of its positives do.  Without positives and others to tell
    apart, only the strict finds are used.
    """
    bodies = documents.select(F.col(text).alias("text"), F.xxhash64(text).alias("key")).where(F.col("text").isNotNull())

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (batch.slice(low, TEXTS_AT_ONCE) for batch in batches for low in range(0, len(batch), TEXTS_AT_ONCE))
        for batch in parts:
            rows = [(key, row) for body, key in zip(*batch.columns, strict=True) for row in examples(body.as_py())]
            columns = [
                pa.array([key.as_py() for key, _ in rows], pa.int64()),
                pa.array([row.index(1.0) for _, row in rows], pa.int32()),
                pa.array([row[-1] for _, row in rows], pa.float64()),
                pa.array([row[:-1] for _, row in rows], pa.list_(pa.float64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["key", "kind", "label", "row"])

    every = staged(bodies.mapInArrow(found, "key bigint, kind int, label double, row array<double>").distinct(), "personal-examples")
    # A row per value that a feature takes; spans are short, so these are few at any number of texts.
    taken = every.select("kind", "label", F.posexplode("row").alias("feature", "value")).groupBy("kind", "label", "feature", "value").count()
    values = taken.toPandas().sort_values(["feature", "value", "kind", "label"])
    sizes = values[values["feature"] == 0].groupby(["kind", "label"])["count"].sum()
    if sizes.index.get_level_values("label").nunique() < 2:
        return SpanModel()
    weights = {group: min(1.0, fit_examples / size) for group, size in sizes.items()}
    values["weight"] = values["count"] * [weights[group] for group in zip(values["kind"], values["label"], strict=True)]
    by_value = values.groupby(["feature", "value"])["weight"].sum()
    cuts = np.stack([cut_points(own.index.get_level_values("value").to_numpy(), own.to_numpy()) for _, own in by_value.groupby("feature")])

    @F.arrow_udf("binary")
    def codes(rows: pa.Array) -> pa.Array:
        return pa.array([code.tobytes() for code in code_rows(_table(rows, len(cuts)), cuts)], pa.binary())

    weight = F.coalesce(*(F.when((F.col("kind") == kind) & (F.col("label") == label), w) for (kind, label), w in weights.items()))
    alike = every.select("kind", "label", codes("row").alias("codes")).groupBy("kind", "label", "codes").count()
    weighed = alike.select("codes", "label", (F.col("count") * weight).alias("weight"))
    trees = fit_trees_on_table(staged(weighed, "personal-shapes"), cuts, trees=30)

    @F.arrow_udf("double")
    def scored(rows: pa.Array) -> pa.Array:
        return pa.array(np.floor(predict(trees, _table(rows, len(cuts))) * SCORE_STEPS) / SCORE_STEPS)

    positives = every.where("label = 1").select("kind", scored("row").alias("score"))
    return SpanModel(trees, dict(positives.groupBy("kind").agg(F.percentile("score", F.lit(1 - KEPT_SHARE))).collect()))


def _table(rows: pa.Array, width: int) -> np.ndarray:
    """Lists of this length as the rows of a matrix."""
    return rows.flatten().to_numpy().reshape(-1, width)


def personal_spans(text: Column, model: SpanModel) -> Column:
    """Array of kind, start, end (code points, end exclusive) and strict; empty for a null text."""

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,strict:boolean>>")
    def found(column: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_())]))
        rows = (model.find(x.as_py() or "") for x in column)
        return pa.array([[{"kind": KINDS[k], "start": s, "end": e, "strict": sure} for s, e, k, sure in row] for row in rows], kind)

    return found(text)


def redact(documents: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """The documents with each stretch of personal data replaced by its kind, such as ``[EMAIL]``.

    Overlapping spans are replaced as one, by the kind that begins first.  Texts
    without personal data, and null texts, stay as they are.
    """

    @F.arrow_udf("string")
    def redacted(column: pa.Array) -> pa.Array:
        out = []
        for value in column:
            body, parts, at = value.as_py(), [], 0
            for start, end, kind, _ in model.find(body or ""):
                if start >= at:
                    parts += [body[at:start], f"[{KINDS[kind].upper()}]"]
                at = max(at, end)
            out.append("".join(parts) + body[at:] if parts else body)
        return pa.array(out, pa.string())

    return documents.withColumn(text, redacted(F.col(text)))


def _listed(spans: Column) -> Column:
    """kind:start:end of all spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of strict finds and digests of the spans of every document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = documents.select("doc_id", personal_spans(F.col("text"), fit_spans(documents)).alias("found"))
    strict = F.filter("found", lambda s: s["strict"])
    kinds = F.transform(strict, lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(kind).__eq__)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(strict), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
