"""Quality classifier: a sparse ensemble of rules over text statistics.

Boosted trees are fitted on a bounded sample of labelled texts.  Every path of a
tree is a rule, such as "over 5 % symbols and under 40 % distinct words"; a
logistic model with an L1 penalty keeps the few rules that matter.  The kept
rules become Spark column expressions, so scoring needs no model at run time.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxledger.llm.boosting import fit_trees, sigmoid
from wxledger.llm.staging import unused
from wxledger.llm.text import hash_words, slices, text_bytes
from wxledger.sources.tables import read_table

FIT_ROWS = 12_000
THRESHOLD = 0.3
STATISTICS = (
    "words", "word_length", "upper", "digits", "bars", "marks", "symbols", "stops", "line_length", "repeated", "distinct", "long_words",
)
_CLASS = np.zeros(256, np.uint8)
for _number, _members in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"|", b"!?", b"#$%&*@^~=<>{}[]\\_+", b".,;:", b"\n"), start=1):
    _CLASS[list(_members)] = _number


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS for each text; a null or empty text has zeros throughout."""
    data, starts = text_bytes(texts)
    out = []
    for low, high in slices(starts):
        own = starts[low : high + 1] - starts[low]
        part, n = data[starts[low] : starts[high]], high - low
        owner = np.repeat(np.arange(n), np.diff(own))
        kinds = np.bincount(owner * 8 + _CLASS[part], minlength=n * 8).reshape(n, 8)
        size = np.maximum(np.diff(own), 1)
        words = hash_words(part, own, lower=True)
        counts = np.maximum(words.counts, 1)
        of = np.repeat(np.arange(n), words.counts)
        again = (words.hashes[1:] == words.hashes[:-1]) & (of[1:] == of[:-1])
        order = np.lexsort((words.hashes, of))
        fresh = np.ones(len(order), bool)
        fresh[1:] = (np.diff(of[order]) > 0) | (words.hashes[order][1:] != words.hashes[order][:-1])
        distinct = np.bincount(of[order][fresh], minlength=n)
        repeated = np.bincount(of[1:][again], minlength=n)
        letters = (size - kinds[:, 1:].sum(axis=1)) / counts
        shares = [kinds[:, k] / size for k in (1, 2, 3, 4, 5, 6)]
        # Distinct words grow more slowly than words do; the root makes short and long texts comparable.
        columns = [
            words.counts, size / counts, *shares, size / (kinds[:, 7] + 1), repeated / counts, distinct / np.sqrt(counts), letters,
        ]
        rows = np.stack([np.asarray(c, float) for c in columns], axis=1)
        rows[np.diff(own) == 0] = 0
        out.append(rows)
    return np.concatenate(out) if out else np.zeros((0, len(STATISTICS)))


def statistics(text: Column) -> Column:
    """Struct of the text's STATISTICS."""

    @F.arrow_udf(", ".join(f"{name} double" for name in STATISTICS))
    def measured(column: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(c) for c in text_statistics(column).T], list(STATISTICS))

    return measured(text)


@dataclass
class RuleModel:
    """Weighted rules; a rule is a tuple of conditions (statistic, above, cut)."""

    bias: float
    rules: list[tuple[float, tuple[tuple[int, bool, float], ...]]]

    def score(self, stats: Column) -> Column:
        """Probability of good quality as a column expression over a statistics struct."""

        def holds(rule: tuple[tuple[int, bool, float], ...]) -> Column:
            tests = [stats[STATISTICS[f]] > cut if above else stats[STATISTICS[f]] <= cut for f, above, cut in rule]
            return reduce(lambda a, b: a & b, tests)

        odds = reduce(lambda a, b: a + b, [F.when(holds(r), w).otherwise(0.0) for w, r in self.rules], F.lit(self.bias))
        return 1 / (1 + F.exp(-odds))


def _lasso(rules: np.ndarray, labels: np.ndarray, penalty: float, steps: int = 400) -> tuple[float, np.ndarray]:
    """Logistic weights with an L1 penalty, by accelerated proximal gradient steps."""
    rate = 4 / (np.linalg.norm(np.column_stack([np.ones(len(rules)), rules]), 2) ** 2 / len(rules))
    held = ahead = np.zeros(rules.shape[1] + 1)
    for step in range(steps):
        error = sigmoid(ahead[0] + rules @ ahead[1:]) - labels
        new = ahead - rate * np.concatenate([[error.mean()], rules.T @ error / len(rules)])
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - rate * penalty, 0)
        ahead, held = new + step / (step + 3) * (new - held), new
    return float(held[0]), held[1:]


def fit_rules(stats: np.ndarray, labels: np.ndarray, penalty: float = 5e-4) -> RuleModel:
    """Fit trees, turn their paths into rules and keep those with a weight."""
    if not len(labels) or labels.min() == labels.max():
        share = float(labels.mean()) if len(labels) else 0.5
        return RuleModel(float(np.log((share + 1e-3) / (1 - share + 1e-3))), [])
    paths = sorted({p for t in fit_trees(stats, labels, trees=25) for p in t.paths()})
    held = np.stack([np.all([(stats[:, f] > cut) == above for f, above, cut in p], axis=0) for p in paths], axis=1).astype(np.float32)
    _, first = np.unique(held, axis=1, return_index=True)
    bias, weights = _lasso(held[:, first], labels, penalty)
    return RuleModel(bias, [(float(w), paths[i]) for w, i in zip(weights, first, strict=True) if w])


def fit_quality(documents: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> RuleModel:
    """Learn from at most about ``fit_rows`` labelled documents, chosen by a hash of their id.

    ``documents`` has doc_id and text, ``labels`` doc_id and quality (0 or 1).
    Rows with a null id or label are left out.  With labels of one kind only, or
    none, every text gets their share as its score.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).dropna()
    share = min(1.0, fit_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    # About fit_rows small rows at any size of the tables.
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(statistics(F.col("text")).alias("s"), "quality")
    found = sorted(tuple(r) for r in rows.select("s.*", "quality").collect())
    table = np.array(found, float).reshape(len(found), len(STATISTICS) + 1)
    return fit_rules(table[:, :-1], table[:, -1])


def score_quality(documents: DataFrame, model: RuleModel, text: str = "text", to: str = "score") -> DataFrame:
    """The documents with their quality score (0 to 1); null texts are scored as empty ones."""
    # The struct is a column of its own, so the statistics are worked out once a text.
    stats = unused(documents, "_statistics")
    return documents.withColumn(stats, statistics(F.col(text))).withColumn(to, model.score(F.col(stats))).drop(stats)


def held_out_from_quality() -> Column:
    """True for the fifth of the documents that the classifier never learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out_from_quality())
    scored = score_quality(documents, fit_quality(documents, labels))
    return scored.select(
        "doc_id", held_out_from_quality().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
