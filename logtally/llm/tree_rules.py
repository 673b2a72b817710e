"""Quality rules: fixed limits on a text's statistics, then gradient-boosted trees over them.

The trees are grown on a bounded labelled sample and kept as flat node arrays, so a
batch of texts is scored with one array step per tree level.  On the features named in
``MONOTONE`` a score can only fall as the feature grows: more symbols or more repetition
never make a text look better.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from logtally.llm import statistics as st

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MONOTONE = {name: -1 for name in ("symbol_words", "symbols", "repeated_lines", "capital_words", "pipes", "same_words")}

BINS = 64
LEARNING_RATE = 0.2
L2 = 1.0


@dataclass(frozen=True)
class TreeModel:
    """All trees' nodes in one set of arrays; a leaf has feature -1 and its own index as children."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    base: float
    depth: int

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                below = x[rows, self.feature[node]] <= self.threshold[node]
                node = np.where(below, self.left[node], self.right[node])
            total += self.value[node]
        return total


def _best_split(codes, g, h, bounds, directions, bins):
    """Largest gain among all features' histogram cuts that keep the asked-for order."""
    best = (1e-6, -1, -1, 0.0, 0.0)
    total_g, total_h = g.sum(), h.sum()
    for f in range(codes.shape[1]):
        left_g = np.cumsum(np.bincount(codes[:, f], g, bins))[:-1]
        left_h = np.cumsum(np.bincount(codes[:, f], h, bins))[:-1]
        right_g, right_h = total_g - left_g, total_h - left_h
        left = np.clip(-left_g / (left_h + L2), *bounds)
        right = np.clip(-right_g / (right_h + L2), *bounds)
        score = lambda value, g, h: -(g * value + 0.5 * (h + L2) * value**2)
        gain = score(left, left_g, left_h) + score(right, right_g, right_h)
        gain -= score(np.clip(-total_g / (total_h + L2), *bounds), total_g, total_h)
        gain[(left_h < 1) | (right_h < 1) | (directions[f] * (right - left) < 0)] = -np.inf
        cut = int(np.argmax(gain))
        if gain[cut] > best[0]:
            best = (gain[cut], f, cut, left[cut], right[cut])
    return best


def fit_trees(
    x: np.ndarray, y: np.ndarray, monotone: dict[int, int] | None = None, trees: int = 60, depth: int = 3
) -> TreeModel:
    """Boost ``trees`` trees on the logistic loss; ``monotone`` maps a feature to +1 or -1.

    With no rows, or one class only, the model scores every text alike.
    """
    base = float(np.log((y.sum() + 1.0) / (len(y) - y.sum() + 1.0)))
    feature, threshold, left, right, value, roots = [], [], [], [], [], []
    directions = np.zeros(x.shape[1])
    for f, way in (monotone or {}).items():
        directions[f] = way
    if len(np.unique(y)) < 2:
        trees = 0
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(x.shape[1])] if trees else []
    codes = np.column_stack([np.searchsorted(e, x[:, f], "left") for f, e in enumerate(edges)]) if trees else None
    score = np.full(len(x), base)

    def add(rows, g, h, leaf_value, bounds, level) -> int:
        node = len(feature)
        for column, item in ((feature, -1), (threshold, np.inf), (left, node), (right, node), (value, leaf_value)):
            column.append(item)
        split = _best_split(codes[rows], g[rows], h[rows], bounds, directions, BINS + 1) if level < depth else (0, -1)
        if split[1] < 0 or split[2] >= len(edges[split[1]]):
            score[rows] += LEARNING_RATE * leaf_value
            value[node] = LEARNING_RATE * leaf_value
            return node
        _, f, cut, low, high = split
        middle = (low + high) / 2
        below = codes[rows, f] <= cut
        sides = {0: (bounds, bounds), 1: ((bounds[0], middle), (middle, bounds[1]))}
        sides[-1] = ((middle, bounds[1]), (bounds[0], middle))
        for_left, for_right = sides[int(directions[f])]
        feature[node], threshold[node] = f, edges[f][cut]
        left[node] = add(rows[below], g, h, low, for_left, level + 1)
        right[node] = add(rows[~below], g, h, high, for_right, level + 1)
        return node

    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        roots.append(add(np.arange(len(x)), p - y, p * (1 - p), 0.0, (-np.inf, np.inf), 0))
    arrays = [np.array(a, t) for a, t in ((roots, int), (feature, int), (threshold, float), (left, int), (right, int), (value, float))]
    return TreeModel(*arrays, base=base, depth=depth)


def fit_quality_rules(x: np.ndarray, y: np.ndarray) -> TreeModel:
    return fit_trees(x, y, {st.FEATURES.index(name): way for name, way in MONOTONE.items()})


def apply_quality_rules(docs: DataFrame, model: TreeModel, min_probability: float = 0.5) -> DataFrame:
    """Append the statistics, ``base_failed``, ``tree_score`` (0 to 1) and ``kept``.

    A text fails the fixed limits with fewer than ``MIN_WORDS`` words or when over
    ``MAX_REPEATED_PERCENT`` of its words stand in a repeated phrase; the others are kept
    when the trees give at least ``min_probability``.  A null or empty text has no words
    and fails.  Columns of ``docs`` with the names of new ones are replaced.
    """
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    fields = [T.StructField(name, T.LongType()) for name in names]
    fields += [T.StructField("base_failed", T.BooleanType()), T.StructField("tree_score", T.DoubleType())]
    fields.append(T.StructField("kept", T.BooleanType()))

    def compute(column: pa.Array) -> dict[str, np.ndarray]:
        counts = st.count_column(column)
        failed = (counts["n_words"] < MIN_WORDS) | (
            100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
        )
        score = 1 / (1 + np.exp(-model.log_odds(st.features(counts))))
        return {**counts, "base_failed": failed, "tree_score": score, "kept": ~failed & (score >= min_probability)}

    return st.with_text_columns(docs, fields, compute)
