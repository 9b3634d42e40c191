"""Small gradient-boosted trees for tables in memory, and for tables of any size that Spark sums up."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CUTS = 31
# Gradients are rounded to this part of one: their sums are then exact, in whatever order they are added.
EXACT = 2.0**-20


@dataclass
class Tree:
    """Nodes in breadth-first order; a leaf has feature -1 and a value."""

    feature: list[int]
    cut: list[float]
    below: list[int]
    value: list[float]

    def predict(self, rows: np.ndarray) -> np.ndarray:
        return np.array(self.value)[self.nodes(rows)]

    def nodes(self, rows: np.ndarray) -> np.ndarray:
        """The number of the leaf that each row ends in."""
        at = np.zeros(len(rows), int)
        feature, cut, below = np.array(self.feature), np.array(self.cut), np.array(self.below)
        while (inner := feature[at] >= 0).any():
            here = at[inner]
            at[inner] = below[here] + (rows[inner, feature[here]] > cut[here])
        return at

    def paths(self) -> list[tuple[tuple[int, bool, float], ...]]:
        """Conditions (feature, above, cut) that lead to each node but the root."""
        out, open_ones = [], [(0, ())]
        while open_ones:
            node, path = open_ones.pop()
            if path:
                out.append(path)
            if self.feature[node] >= 0:
                for above in (False, True):
                    open_ones.append((self.below[node] + above, (*path, (self.feature[node], above, self.cut[node]))))
        return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _grow(codes: np.ndarray, cuts: np.ndarray, gradient: np.ndarray, weight: np.ndarray, depth: int, least: float) -> Tree:
    tree = Tree([-1], [0.0], [0], [0.0])
    level = {0: np.arange(len(codes))}
    for step in range(depth + 1):
        following = {}
        for node, rows in level.items():
            g, h = gradient[rows], weight[rows]
            tree.value[node] = float(g.sum() / (h.sum() + 1))
            if step == depth or len(rows) < 2 * least:
                continue
            best = (1e-6, -1, 0)
            for f in range(codes.shape[1]):
                own = codes[rows, f]
                left_g, left_h, left_n = (np.cumsum(np.bincount(own, w, CUTS + 1))[:-1] for w in (g, h, None))
                gain = left_g**2 / (left_h + 1) + (g.sum() - left_g) ** 2 / (h.sum() - left_h + 1) - g.sum() ** 2 / (h.sum() + 1)
                gain[(left_n < least) | (len(rows) - left_n < least)] = 0
                if gain.max() > best[0]:
                    best = (gain.max(), f, int(gain.argmax()))
            if best[1] < 0:
                continue
            _, f, c = best
            tree.feature[node], tree.cut[node], tree.below[node] = f, float(cuts[f, c]), len(tree.feature)
            above = codes[rows, f] > c
            for side in (rows[~above], rows[above]):
                following[len(tree.feature)] = side
                for column, empty in ((tree.feature, -1), (tree.cut, 0.0), (tree.below, 0), (tree.value, 0.0)):
                    column.append(empty)
        level = following
    return tree


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3, least: int = 10) -> list[Tree]:
    """Boosted trees for a 0/1 label; the log-odds are the sum of their values."""
    cuts = np.quantile(rows, np.linspace(0, 1, CUTS + 2)[1:-1], axis=0).T
    codes = np.stack([np.searchsorted(c, rows[:, f], "left") for f, c in enumerate(cuts)], axis=1)
    start = float(np.log((labels.mean() + 1e-3) / (1 - labels.mean() + 1e-3)))
    out, odds = [Tree([-1], [0.0], [0], [start])], np.full(len(rows), start)
    for _ in range(trees):
        p = sigmoid(odds)
        tree = _grow(codes, cuts, labels - p, p * (1 - p), depth, least)
        tree.value = [v * rate for v in tree.value]
        out.append(tree)
        odds += tree.predict(rows)
    return out


def cut_points(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """CUTS quantiles of one feature, from its distinct values in ascending order and their weights."""
    ends = np.cumsum(weights)
    at = np.linspace(0, 1, CUTS + 2)[1:-1] * max(0.0, ends[-1] - 1)
    low, high = (values[np.minimum(np.searchsorted(ends, whole, "right"), len(values) - 1)] for whole in (np.floor(at), np.floor(at) + 1))
    return low + (high - low) * (at % 1)


def code_rows(rows: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """For each value, how many of its feature's cuts lie below it."""
    return np.stack([np.searchsorted(c, rows[:, f], "left") for f, c in enumerate(cuts)], axis=1).astype(np.uint8)


def _level_sums(coded: DataFrame, trees: list[Tree], tree: Tree, level: list[int], features: int) -> np.ndarray:
    """Gradient, curvature and weight of all rows by node of the level, feature and code."""
    shape = (len(level), features, CUTS + 1)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((3, np.prod(shape)))
        place = np.full(len(tree.value), -1)
        place[level] = range(len(level))
        for batch in batches:
            codes = np.frombuffer(b"".join(batch["codes"].to_pylist()), np.uint8).reshape(-1, features).astype(int)
            node = place[tree.nodes(codes)]
            codes, node, label, weight = (x[node >= 0] for x in (codes, node, batch["label"].to_numpy(), batch["weight"].to_numpy()))
            p = predict(trees, codes)
            slots = ((node[:, None] * features + np.arange(features)) * (CUTS + 1) + codes).ravel()
            for own, part in zip(total, (weight * (label - p), weight * p * (1 - p), weight), strict=True):
                own += np.bincount(slots, np.repeat(np.round(part / EXACT) * EXACT, features), len(own))
        used = np.flatnonzero(total[2])
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, total[:, used])], ["slot", "g", "h", "n"])

    parts = coded.mapInArrow(summed, "slot bigint, g double, h double, n double")
    sums = np.zeros((3, np.prod(shape)))
    for slot, *own in parts.groupBy("slot").agg(F.sum("g"), F.sum("h"), F.sum("n")).collect():  # a few thousand rows at most
        sums[:, slot] = own
    return sums.reshape(3, *shape)


def fit_trees_on_table(coded: DataFrame, cuts: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3, least: int = 10) -> list[Tree]:
    """Boosted trees as of :func:`fit_trees`, from all rows of a table of any size.

    ``coded`` has codes (binary, a byte a feature, as of :func:`code_rows`), label
    (0.0 or 1.0) and weight (double).  It is read once for each level of a tree, so it
    should be a written table.  Only sums by node, feature and code reach the driver.
    """
    weight, positive = coded.agg(F.sum("weight"), F.sum(F.col("weight") * F.col("label"))).first()
    share = positive / weight
    out = [Tree([-1], [0.0], [0], [round(float(np.log((share + 1e-3) / (1 - share + 1e-3))), 6)])]
    for _ in range(trees):
        tree, level = Tree([-1], [0.0], [0], [0.0]), [0]
        for _ in range(depth):
            sums, following = _level_sums(coded, out, tree, level, len(cuts)), []
            for i, node in enumerate(level):
                g, h, n = whole = sums[:, i, 0].sum(axis=1)
                left = sums[:, i].cumsum(axis=2)[:, :, :-1]
                gain = left[0] ** 2 / (left[1] + 1) + (g - left[0]) ** 2 / (h - left[1] + 1) - g**2 / (h + 1)
                gain[(left[2] < least) | (n - left[2] < least)] = 0
                if gain.max() <= 1e-6:
                    continue
                f, c = np.unravel_index(gain.argmax(), gain.shape)
                tree.feature[node], tree.cut[node], tree.below[node] = int(f), float(c), len(tree.feature)
                for side in (left[:, f, c], whole - left[:, f, c]):
                    following.append(len(tree.feature))
                    for column, value in ((tree.feature, -1), (tree.cut, 0.0), (tree.below, 0), (tree.value, float(rate * side[0] / (side[1] + 1)))):
                        column.append(value)
            level = following
            if not level:
                break
        if len(tree.feature) == 1:  # Nothing is left to tell apart, nor will be for later trees.
            break
        out.append(tree)
    return [replace(t, cut=[float(cuts[f, int(c)]) if f >= 0 else 0.0 for f, c in zip(t.feature, t.cut, strict=True)]) for t in out]


def predict(trees: list[Tree], rows: np.ndarray) -> np.ndarray:
    """Probability of label 1."""
    return sigmoid(np.sum([t.predict(rows) for t in trees], axis=0))
