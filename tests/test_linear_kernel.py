"""Support vector regression with a linear kernel against a plain solver."""

import numpy as np
import pandas as pd
import pytest

from fleetspark.operators import models


def test_linear_kernel_reaches_the_minimum(spark):
    rng = np.random.RandomState(3)
    x = rng.normal(size=(200, 3)) * [1, 5, 0.1] + [0, 10, 3]
    y = x @ [2.0, -0.5, 8.0] + rng.standard_t(2, 200)
    frame = spark.createDataFrame(pd.DataFrame(np.c_[x, y], columns=["a", "b", "c", "y"])).repartition(5)
    model = models.support_vector_regression(frame, ["a", "b", "c"], "y", c=5.0, epsilon=0.5, kernel="linear", delta=0.05)
    z = np.c_[(x - x.mean(0)) / x.std(0), np.ones(200)]
    loss = lambda w: 0.5 * w[:3] @ w[:3] + 5 * np.maximum(0, np.abs(y - z @ w) - 0.5).sum()
    best = plain = np.zeros(4)
    for step in range(1, 30_000):  # plain subgradient steps
        r = y - z @ plain
        plain = plain - (plain * [1, 1, 1, 0] - 5 * (np.sign(r) * (np.abs(r) > 0.5)) @ z) / (200 + 5 * step)
        best = min(best, plain, key=loss)
    assert loss(model.weights) <= loss(best) * 1.005
    got = model.transform(frame).toPandas()
    assert np.abs(got["prediction"] - got["y"]).median() < 1.5
    with pytest.raises(ValueError):
        models.support_vector_regression(frame, ["a"], "y", kernel="cubic")
