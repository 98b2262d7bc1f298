"""Parts of the text classifiers against plain versions, on made-up texts."""

import random

import numpy as np
import pytest

from fleetspark.llm import features, quality, toxicity
from fleetspark.session import ship_package


def test_pairs_of_words_that_are_harmless_alone(spark):
    ship_package(spark)
    rng = random.Random(2)
    rows = []
    for n in range(1500):
        first, second = rng.random() < 0.5, rng.random() < 0.5
        words = rng.choices([f"word{k}" for k in range(200)], k=15) + ["northerners" if first else "friends", "vermin" if second else "lovely"]
        rng.shuffle(words)
        rows.append((n, " ".join(words), int(first == second)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(4)
    model = toxicity.fit_toxicity(docs, docs.where("doc_id % 3 > 0").select("doc_id", "toxic"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, model).collect()}
    right = [(scores[n] >= 0.5) == bool(label) for n, _, label in rows if n % 3 == 0]
    assert sum(right) > 0.95 * len(right)


def test_pairwise_sums_equal_a_double_loop():
    rng = np.random.RandomState(3)
    model = toxicity.ToxicityModel(rng.normal(size=(50, 4)), 0.3)
    texts, terms = np.repeat([0, 1, 3], [20, 3, 1]), np.r_[rng.permutation(50)[:20], 4, 7, 9, 2]
    got = model.raw(texts, terms, 4)
    for n in range(4):
        own = terms[texts == n]
        dim = min(1.0, toxicity.PAIRED_TERMS / max(len(own), 1))
        pairs = sum(model.table[a, 1:] @ model.table[b, 1:] for k, a in enumerate(own) for b in own[:k])
        assert got[n] == pytest.approx(0.3 + model.table[own, 0].sum() + dim * pairs)


def test_hinge_loss_model_reaches_the_minimum():
    rng = np.random.RandomState(5)
    labels = rng.randint(0, 2, 60)
    terms = [np.unique(np.r_[rng.choice(12, 3), 12 + y if rng.rand() < 0.8 else 14]) for y in labels]
    rows = features.LabelledTerms(None, None, labels, np.r_[0, np.cumsum([len(t) for t in terms])], np.concatenate(terms))
    weights, offset = quality.dual_coordinate_descent(rows, np.ones(15), 0.3, 2000)
    data = np.zeros((60, 16))
    for n, t in enumerate(terms):
        data[n, t] = 1 / np.sqrt(len(t))
    data[:, 15] = 1
    signs, cost = 2 * labels - 1, 0.3 * 60 / (2 * np.bincount(labels))[labels]
    loss = lambda w: 0.5 * w @ w + (cost * np.maximum(0, 1 - signs * (data @ w))).sum()
    best, plain = np.zeros(16), np.zeros(16)
    for step in range(1, 40_000):  # plain subgradient steps
        plain -= (plain - (cost * signs * (signs * (data @ plain) < 1)) @ data) / (step + 50)
        best = min(best, plain.copy(), key=loss)
    assert loss(np.r_[weights, offset]) <= loss(best) + 1e-3


def test_a_share_of_the_rows_is_chosen_at_every_size():
    for rows in (10**4, 10**7, 10**11, 10**15):
        limit = features.hash_limit(10_000, rows)
        assert (limit + 2**63) * rows / 2**64 == pytest.approx(10_000, rel=1e-3)
    assert features.hash_limit(10, 0) == 2**63 - 1
