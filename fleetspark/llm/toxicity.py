"""Toxicity from a factorization machine over hashed words and word stems.

Besides a weight per word the model learns a vector per word, whose inner products weigh
pairs of words in the same text: an insult beside a mention of a group counts for more
than the sum of both.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from fleetspark.llm.features import LabelledTerms, TermHashing, fit_sigmoid, labelled_terms, scored, sigmoid

HASHING = TermHashing(bits=18, stems=(4, 5, 6))

#: Terms up to which a text's pairs count in full.
PAIRED_TERMS = 10


def _dimmed(texts: np.ndarray, count: int) -> np.ndarray:
    """Strength of the terms in each text's pairs: the number of pairs grows with its square, their joint weight must not."""
    return np.sqrt(np.minimum(1.0, PAIRED_TERMS / np.maximum(np.bincount(texts, minlength=count), 1)))


@dataclass
class ToxicityModel:
    """Column 0 of ``table`` holds the words' weights, the others their interaction vectors."""

    table: np.ndarray
    offset: float
    slope: float = 1.0
    shift: float = 0.0

    def __post_init__(self):
        self.known = self.table.any(axis=1)

    def raw(self, texts: np.ndarray, terms: np.ndarray, count: int) -> np.ndarray:
        known = np.flatnonzero(self.known[terms])
        texts, rows = texts[known], self.table[terms[known]]
        rows[:, 1:] *= _dimmed(texts, count)[texts, None]
        out = self.offset + np.bincount(texts, rows[:, 0], count)
        for v in rows.T[1:]:
            out += 0.5 * (np.bincount(texts, v, count) ** 2 - np.bincount(texts, v * v, count))
        return out

    def __call__(self, texts: np.ndarray, terms: np.ndarray, count: int) -> np.ndarray:
        return sigmoid(self.slope * self.raw(texts, terms, count) + self.shift)


def fit_machine(rows: LabelledTerms, telling: np.ndarray, known: np.ndarray, factors: int, epochs: int, rate: float, shrink: float,
                faint: float = 0.05, batch: int = 64, seed: int = 11) -> ToxicityModel:
    """Minimise the logistic loss by AdaGrad steps over small batches.

    All ``known`` terms have interaction vectors, also those that say nothing by themselves; only
    ``telling`` ones have weights. Vectors that stay shorter than ``faint`` are noise and go.
    """
    rng = np.random.RandomState(seed)
    table = np.zeros((len(known), 1 + factors))
    table[known, 1:] = rng.normal(0, 0.01, (int(known.sum()), factors))
    squares = np.full_like(table, 1e-6)
    share = np.clip(rows.labels.mean(), 1e-3, 1 - 1e-3)
    offset, offset_square = float(np.log(share / (1 - share))), 1e-6
    texts = np.repeat(np.arange(len(rows.labels)), np.diff(rows.starts))
    keep = known[rows.terms]
    texts, terms = texts[keep], rows.terms[keep]
    starts = np.searchsorted(texts, np.arange(len(rows.labels) + 1))
    for _ in range(epochs):
        order = rng.permutation(len(rows.labels))
        for first in range(0, len(order), batch):
            chosen = order[first : first + batch]
            sizes = starts[chosen + 1] - starts[chosen]
            text = np.repeat(np.arange(len(chosen)), sizes)
            at = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(starts[chosen], sizes)
            term = terms[at]
            rows_now = table[term]
            dim = _dimmed(text, len(chosen))[text, None]
            rows_now[:, 1:] *= dim
            sums = np.stack([np.bincount(text, v, len(chosen)) for v in rows_now.T], axis=1)
            squared = np.stack([np.bincount(text, v * v, len(chosen)) for v in rows_now.T[1:]], axis=1)
            raw = offset + sums[:, 0] + 0.5 * (sums[:, 1:] ** 2 - squared).sum(axis=1)
            error = sigmoid(raw) - rows.labels[chosen]
            slopes = np.empty_like(rows_now)
            slopes[:, 0] = error[text] * telling[term]
            slopes[:, 1:] = error[text, None] * dim * (sums[text, 1:] - rows_now[:, 1:])
            unique, back = np.unique(term, return_inverse=True)
            step = np.stack([np.bincount(back, v, len(unique)) for v in slopes.T], axis=1) + shrink * table[unique]
            squares[unique] += step**2
            table[unique] -= rate * step / np.sqrt(squares[unique])
            offset_square += error.sum() ** 2
            offset -= rate * error.sum() / np.sqrt(offset_square)
    table[np.linalg.norm(table[:, 1:], axis=1) < faint, 1:] = 0
    return ToxicityModel(table, offset)


def telling_terms(counts: np.ndarray, texts: np.ndarray, least: float) -> np.ndarray:
    """Terms of which toxic texts have clearly more or fewer than chance allows (chi-squared of at least ``least``)."""
    uses, share = counts.sum(axis=0), texts[1] / texts.sum()
    spread = uses * share * (1 - share) * (1 - uses / texts.sum())
    return (uses >= 3) & ((counts[1] - uses * share) ** 2 >= least * np.maximum(spread, 1e-9))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 max_rows: int = 10_000, least: float = 10.0, least_share: float = 0.02, factors: int = 4, epochs: int = 10,
                 rate: float = 0.1, shrink: float = 0.02) -> ToxicityModel:
    """Learn to tell toxic texts (label 1) from others.

    All labelled rows decide which terms tell the classes apart by themselves (see ``telling_terms``)
    and get a weight. Those and all terms in at least ``least_share`` of the labelled texts take part
    in pairs: two words may be harmless each and toxic together. The machine is fitted on about
    ``max_rows`` labelled rows at most; a fifth of them is kept out of the fit to map its sums to
    probabilities. A labelled row delivered twice counts twice. Without rows of both classes every
    score is the share of label 1 (0 without any).
    """
    rows = labelled_terms(docs, labels, HASHING, max_rows, id_col, text_col, label_col)
    if len(np.unique(rows.labels)) < 2:
        share = float(rows.labels.mean()) if len(rows.labels) else 0.0
        return ToxicityModel(np.zeros((1 << HASHING.bits, 1)), 0.0, 0.0, float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    fitted, others = rows.kept_out()
    telling = telling_terms(rows.counts, rows.texts, least)
    model = fit_machine(fitted, telling, telling | (rows.counts.sum(axis=0) >= least_share * rows.texts.sum()), factors, epochs, rate, shrink)
    texts = np.repeat(np.arange(len(others.labels)), np.diff(others.starts))
    model.slope, model.shift = fit_sigmoid(model.raw(texts, others.terms, len(others.labels)), others.labels)
    model.table = model.table.astype(np.float32)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and toxicity score (0 to 1) of every row; null and empty texts get the model's score for no words, repeated rows equal scores."""
    return scored(docs, HASHING, model, id_col, text_col)
