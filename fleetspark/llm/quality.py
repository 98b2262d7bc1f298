"""Text quality from n-gram indicators scaled by class log-count ratios under a linear hinge-loss model."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from fleetspark.llm.features import LabelledTerms, TermHashing, fit_sigmoid, labelled_terms, scored, sigmoid

HASHING = TermHashing(bits=18, marks=True, pairs=True)


def _margins(weights: np.ndarray, texts: np.ndarray, terms: np.ndarray, count: int) -> np.ndarray:
    """Inner products of the weights with the texts' indicator vectors of unit length."""
    sizes = np.maximum(np.bincount(texts, minlength=count), 1)
    return np.bincount(texts, weights[terms], count) / np.sqrt(sizes)


def dual_coordinate_descent(rows: LabelledTerms, ratios: np.ndarray, cost: float, epochs: int, seed: int = 7) -> tuple[np.ndarray, float]:
    """Weights and offset of the L2-regularised hinge-loss model, one dual variable at a time."""
    signs = np.where(rows.labels == 1, 1.0, -1.0)
    n = len(signs)
    balance = n / (2 * np.maximum(np.bincount(rows.labels, minlength=2), 1))
    values = [ratios[rows.terms[a:b]] / np.sqrt(max(1, b - a)) for a, b in zip(rows.starts, rows.starts[1:])]
    norms = np.array([v @ v + 1 for v in values])
    weights, offset, dual = np.zeros(len(ratios)), 0.0, np.zeros(n)
    shuffle = np.random.RandomState(seed)
    for _ in range(epochs):
        moved = 0.0
        for i in shuffle.permutation(n):
            terms, x = rows.terms[rows.starts[i] : rows.starts[i + 1]], values[i]
            gap = signs[i] * (weights[terms] @ x + offset) - 1
            new = min(max(dual[i] - gap / norms[i], 0.0), cost * balance[rows.labels[i]])
            step = (new - dual[i]) * signs[i]
            if step:
                weights[terms] += step * x
                offset += step
                dual[i] = new
                moved = max(moved, abs(step))
        if moved < 1e-4:
            break
    return weights, offset


@dataclass
class QualityModel:
    weights: np.ndarray
    offset: float
    slope: float
    shift: float

    def __call__(self, texts: np.ndarray, terms: np.ndarray, count: int) -> np.ndarray:
        return sigmoid(self.slope * (_margins(self.weights, texts, terms, count) + self.offset) + self.shift)


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                max_rows: int = 10_000, smoothing: float = 1.0, cost: float = 0.3, epochs: int = 20) -> QualityModel:
    """Learn to tell good texts (label 1) from bad ones.

    Terms are words, runs of punctuation and neighbouring pairs, hashed. Their log-count
    ratios come from all labelled rows; the linear model is fitted on about ``max_rows`` of
    them at most, with both classes weighing the same. A fifth of those is kept out of the fit
    to map margins to probabilities. A labelled row delivered twice counts twice. Without rows of both classes every score is the share of label 1 (0.5 without any).
    """
    rows = labelled_terms(docs, labels, HASHING, max_rows, id_col, text_col, label_col)
    if len(np.unique(rows.labels)) < 2:
        share = float(rows.labels.mean()) if len(rows.labels) else 0.5
        return QualityModel(np.zeros(1 << HASHING.bits), 0.0, 0.0, float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    bad, good = rows.counts + smoothing
    ratios = np.log(good / good.sum()) - np.log(bad / bad.sum())
    fitted, others = rows.kept_out()
    inner, offset = dual_coordinate_descent(fitted, ratios, cost, epochs)
    weights = inner * ratios
    texts = np.repeat(np.arange(len(others.labels)), np.diff(others.starts))
    slope, shift = fit_sigmoid(_margins(weights, texts, others.terms, len(others.labels)) + offset, others.labels)
    return QualityModel(weights.astype(np.float32), offset, slope, shift)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and quality score (0 to 1) of every row; null and empty texts get the model's score for no terms, repeated rows equal scores."""
    return scored(docs, HASHING, model, id_col, text_col)
