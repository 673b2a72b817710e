"""Quality scores learned from preferences: a good text should outrank a poor one.

A Bradley-Terry model gives every text a strength, linear in its form features, such that
``P(a preferred to b) = sigmoid(strength(a) - strength(b))``.  It is fitted by logistic loss
on the feature differences of preference pairs.  The strength at the quantile that matches
the share of poor texts in the sample becomes the 0.5 mark of the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from logtally.llm import statistics as st

PAIRS = 100_000
L2 = 1e-4
KNOTS = (0.02, 0.1, 0.3)


@dataclass(frozen=True)
class StrengthModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float
    spread: float

    def strength(self, x: np.ndarray) -> np.ndarray:
        return (_expand(x) - self.mean) / self.scale @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        """0 to 1; 0.5 at the threshold."""
        return 1 / (1 + np.exp(-np.clip((self.strength(x) - self.threshold) / self.spread, -500, 500)))


def _expand(x: np.ndarray) -> np.ndarray:
    """Each feature itself and how far it rises above a few low levels, so a small share can count in full."""
    return np.column_stack([x, *(np.minimum(x, knot) for knot in KNOTS)])


def fit_strengths(x: np.ndarray, good: np.ndarray, pairs: int = PAIRS, seed: int = 11) -> StrengthModel:
    """Fit on ``pairs`` random (good, poor) pairs by Newton steps.

    With only one kind of text there is no preference to learn: all texts score alike, at
    0.5 or more if the sample has good texts or none at all, and below if all are poor.
    """
    wide = _expand(x) if len(x) else np.zeros((1, len(st.FEATURES) * (1 + len(KNOTS))))
    mean, scale = wide.mean(0), np.maximum(wide.std(0), 1e-6)
    winners, losers = np.flatnonzero(good == 1), np.flatnonzero(good != 1)
    weights = np.zeros(wide.shape[1])
    if not len(winners) or not len(losers):
        return StrengthModel(mean, scale, weights, 1.0 if len(losers) else 0.0, 1.0)
    z = (wide - mean) / scale
    rng = np.random.default_rng(seed)
    gap = z[rng.choice(winners, pairs)] - z[rng.choice(losers, pairs)]
    for _ in range(12):
        p = 1 / (1 + np.exp(np.clip(gap @ weights, -500, 500)))
        hessian = (gap * (p * (1 - p))[:, None]).T @ gap / pairs + L2 * np.eye(len(weights))
        weights += np.linalg.solve(hessian, gap.T @ p / pairs - L2 * weights)
    ranked = np.sort(z @ weights)
    cut = len(losers)
    threshold = (ranked[cut - 1] + ranked[cut]) / 2
    return StrengthModel(mean, scale, weights, float(threshold), float(max(ranked.std() / 4, 1e-6)))


def score_quality(docs: DataFrame, model: StrengthModel) -> DataFrame:
    """Append ``score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.5 upwards).

    Null and empty texts are scored as texts without words.
    """

    def compute(column: pa.Array) -> dict[str, np.ndarray]:
        score = model.score(st.features(st.count_column(column)))
        return {"score": score, "predicted": (score >= 0.5).astype(np.int32)}

    return st.with_text_columns(docs, [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())], compute)
