"""Boosted trees against a plain fit and in any order of rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetspark.operators import models


@pytest.fixture(scope="module")
def steps(spark):
    # Made-up data: steps and a slope in two features, a third that says nothing.
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.integers(0, 20, 3000), rng.integers(0, 9, 3000), rng.normal(0, 1, 3000)]).astype(float)
    y = 10.0 * (x[:, 0] > 7) + x[:, 1] * (x[:, 0] > 12) + rng.normal(0, 0.1, 3000)
    return spark.createDataFrame([tuple(map(float, r)) for r in np.column_stack([x, y])], "a double, b double, c double, y double"), x, y


def _plain_tree(x, y, depth, least):
    """Mean of each row's leaf in a tree that tries every place between two values."""
    best = (1e-12, None)
    for f in range(x.shape[1]) if depth else ():
        for cut in np.unique(x[:, f])[:-1]:
            left = x[:, f] <= cut
            if min(left.sum(), (~left).sum()) >= least:
                gain = y.var() - (left.mean() * y[left].var() + (~left).mean() * y[~left].var())
                best = max(best, (gain, (f, cut)), key=lambda g: g[0])
    if best[1] is None:
        return np.full(len(y), y.mean())
    left = x[:, best[1][0]] <= best[1][1]
    out = np.empty(len(y))
    for side in (left, ~left):
        out[side] = _plain_tree(x[side], y[side], depth - 1, least)
    return out


def test_boosting_equals_a_plain_fit(steps):
    df, x, y = steps
    model = models.boosted_trees(["a", "b"], "y", maxIter=12, stepSize=0.2, featureSubsetStrategy="all").fit(df)
    expected = _plain_tree(x[:, :2], y, 3, 5)
    for _ in range(11):
        expected = expected + 0.4 * _plain_tree(x[:, :2], y - expected, 3, 5)
    got = model.transform(df).select("y", "prediction").toPandas()
    assert np.allclose(got["prediction"], expected[np.argsort(y)][np.argsort(np.argsort(got["y"]))], atol=1e-4)


def test_same_rows_give_the_same_model(steps):
    df, _, _ = steps
    one, other = (models.boosted_trees(["a", "b", "c"], "y", maxIter=10, subsamplingRate=0.7).fit(rows)
                  for rows in (df, df.orderBy(F.desc("c")).repartition(7)))
    assert all(np.array_equal(s.cut, t.cut) and np.array_equal(s.value, t.value) for s, t in zip(one.trees, other.trees))


def test_missing_feature_is_an_error(spark):
    df = spark.createDataFrame([(1.0, 1.0), (None, 2.0)], "a double, y double")
    with pytest.raises(Exception, match="missing values"):
        models.boosted_trees(["a"], "y", maxIter=1).fit(df)


def test_many_fits_start_no_more_jobs_than_one(spark, steps):
    df, _, _ = steps
    folded = df.withColumn("fold", F.pmod(F.xxhash64("c"), F.lit(3)).cast("int"))
    configs = [{"kind": "boosted_trees", "maxIter": 10, "stepSize": rate} for rate in (0.05, 0.1)]

    def jobs(run):
        last = max(spark.sparkContext.statusTracker().getJobIdsForGroup(None), default=0)
        result = run()
        return result, max(spark.sparkContext.statusTracker().getJobIdsForGroup(None)) - last

    def one():
        return models.boosted_trees(["a", "b", "c"], "y", maxIter=10, stepSize=0.1).fit(folded.where("fold != 2"))

    def many():
        return models.cross_validate_many(configs, folded, df, ["a", "b", "c"], "y", folds=3)
    (model, single), (scores, all_) = jobs(one), jobs(many)
    assert all_ < 3 * single
    assert scores[1]["test_rmse"] == pytest.approx(models.rmse_value(model.transform(df), "y"), rel=1e-9)
