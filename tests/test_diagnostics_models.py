"""Least squares and diagnostics against NumPy; splits, scalers and models on a planted trend."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetspark.operators import ml, models


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up regression data with a planted linear trend and noise.
    rng = np.random.default_rng(5)
    n = 400
    x1 = rng.normal(0, 1, n)
    x2 = 2388 + rng.normal(0, 0.07, n)          # near-constant with a large mean, like fan speed
    x3 = rng.normal(5, 2, n)
    y = 3 * x1 - 40 * (x2 - 2388) + 0.5 * x3 + rng.normal(0, 0.5, n)
    unit = np.repeat(np.arange(1, 21), 20)
    cycle = np.tile(np.arange(1, 21), 20)
    rows = [(int(u), int(c), float(a), float(b), float(d), float(e)) for u, c, a, b, d, e in
            zip(unit, cycle, x1, x2, x3, y)]
    df = spark.createDataFrame(rows, "unit_id bigint, time_in_cycles bigint, x1 double, x2 double, x3 double, "
                                     "y double").repartition(4)
    return df, np.column_stack([x1, x2, x3]), y


def test_least_squares_matches_numpy(planted):
    df, x, y = planted
    fit = ml.fit_least_squares(df, ["x1", "x2", "x3"], "y")
    design = np.column_stack([np.ones(len(y)), x])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert fit.intercept == pytest.approx(beta[0], rel=1e-6)
    assert np.allclose(fit.coef, beta[1:], rtol=1e-6)


def test_collinear_fitted_values_unique(spark, planted):
    df, x, y = planted
    dup = df.withColumn("x4", F.col("x1") * 2.0)
    fit = ml.fit_least_squares(dup, ["x1", "x2", "x3", "x4"], "y")
    got = np.array([r["prediction"] for r in fit.transform(dup).orderBy("unit_id", "time_in_cycles").collect()])
    design = np.column_stack([np.ones(len(y)), x])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    order = np.lexsort((np.tile(np.arange(1, 21), 20), np.repeat(np.arange(1, 21), 20)))
    assert np.allclose(got, (design @ beta)[order], atol=1e-6)


def test_splits_are_layout_free(spark, planted):
    df, _, _ = planted
    cols = df.columns
    a = {tuple(r[:-1]): r[-1] for r in ml.split_rows(df, cols).collect()}
    b = {tuple(r[:-1]): r[-1] for r in ml.split_rows(df.repartition(11).orderBy(F.rand(1)), cols).collect()}
    assert a == b
    share = sum(v == "validation" for v in a.values()) / len(a)
    assert abs(share - 0.2) <= 3 * (0.16 / len(a)) ** 0.5 + 1 / len(a)
    folds = [r["fold"] for r in ml.assign_folds(df, cols).collect()]
    assert set(folds) == {0, 1, 2, 3, 4}


def test_scalers(spark):
    train = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0), (None, 5.0), (float("nan"), 5.0)], "a double, c double")
    test = spark.createDataFrame([(2.0, 7.0), (None, 1.0), (float("nan"), 5.0), (5.0, 5.0)], "a double, c double")
    std = ml.standard_scale(train, test, ["a", "c"]).collect()
    assert std[0]["a"] == 0.0 and std[3]["a"] == 3.0 and std[1]["a"] is None and std[2]["a"] != std[2]["a"]
    assert std[0]["c"] == 0.0
    mm = ml.minmax_scale(train, test, ["a", "c"]).collect()
    assert mm[0]["a"] == 0.5 and mm[3]["a"] == 2.0 and mm[0]["c"] == 0.0


def _rmse(df, label="y"):
    return ml.rmse_value(df, label)


@pytest.mark.parametrize("kind", ["linear", "random_forest", "boosted_trees", "support_vector", "bagged_forest"])
def test_models_beat_the_mean(spark, planted, kind):
    df, _, _ = planted
    train = df.where("unit_id <= 15")
    test = df.where("unit_id > 15")
    params = {"bags": 3, "trees": 10} if kind == "bagged_forest" else {}
    if kind == "boosted_trees":
        params = {"maxIter": 20}
    model = models.fit_model(kind, train, ["x1", "x2", "x3"], "y", 42, **params)
    mean = train.agg(F.avg("y")).first()[0]
    baseline = _rmse(test.withColumn("prediction", F.lit(mean)))
    assert _rmse(model.transform(test)) < baseline


def test_saved_model_predicts_identically(spark, planted, tmp_path):
    df, _, _ = planted
    model = models.boosted_trees(["x1", "x2", "x3"], "y", 42, maxIter=5).fit(df)
    path = str(tmp_path / "model")
    models.save_model(model, path)
    again = models.load_model(path)
    assert models.model_features(again) == ["x1", "x2", "x3"]
    a = [r["prediction"] for r in model.transform(df).orderBy("unit_id", "time_in_cycles").collect()]
    b = [r["prediction"] for r in again.transform(df).orderBy("unit_id", "time_in_cycles").collect()]
    assert a == b
    rounded = models.score_rul(again, df).select("prediction", "rul").collect()
    assert all(r["rul"] == round(r["prediction"]) for r in rounded)


def test_random_search_small(spark, planted):
    df, _, _ = planted
    out = models.random_search(df, ["x1", "x2", "x3"], "y", n_iter=3, folds=3, rounds=3, parallelism=4).collect()
    assert sorted(r["candidate"] for r in out) == [1, 2, 3]
    assert sorted(r["rank"] for r in out) == [1, 2, 3]
    best = min(out, key=lambda r: r["rank"])
    assert best["mean_r2"] == max(r["mean_r2"] for r in out)
    for r in out:
        assert 0.01 <= r["learning_rate"] <= 0.2 and 3 <= r["max_depth"] <= 10 and 0.6 <= r["row_fraction"] <= 1
    again = models.draw_candidates(3, 42)
    assert [c["learning_rate"] for c in again] == [r["learning_rate"] for r in sorted(out, key=lambda r: r["candidate"])]


def test_training_job_saves_feature_list(spark, tmp_path):
    from fleetspark.plans import jobs
    from fleetspark.schemas import READING_COLUMNS, SIGNAL_COLUMNS
    # Made-up run-to-failure readings: two units whose signals drift with wear.
    rng = np.random.default_rng(4)
    rows = []
    for unit, life in ((1, 40), (2, 55)):
        for cycle in range(1, life + 1):
            wear = cycle / life
            values = {c: 0.0 for c in READING_COLUMNS}
            values.update({"unit_id": unit, "time_in_cycles": cycle})
            for j, s in enumerate(SIGNAL_COLUMNS):
                values[s] = float(100 + j + 5 * wear ** 2 + rng.normal(0, 0.1))
            rows.append(tuple(values[c] for c in READING_COLUMNS))
    schema = ", ".join(f"{c} {'bigint' if i < 2 else 'double'}" for i, c in enumerate(READING_COLUMNS))
    raw = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "model")
    model, used = jobs.train_rul_model(raw, path, clip=30)
    assert models.model_features(models.load_model(path))[-1] == "principal_recon_w32"
    assert used.agg(F.max("rul")).first()[0] == 30


def test_leaderboard_rows(spark, planted):
    df, _, _ = planted
    split = ml.split_rows(df, df.columns)
    rows = models.leaderboard(["linear", "random_forest"], split, df.where("unit_id > 15"), ["x1", "x2", "x3"], "y")
    assert [r["model"] for r in rows] == ["linear", "random_forest"]
    assert all(r["duration_seconds"] > 0 and r["test_rmse"] is not None for r in rows)


def test_split_and_fold_shares_on_tables(spark, sf001):
    from fleetspark.plans import modeling
    split = modeling.holdout_split(spark, sf001)
    n = split.count()
    tol = 3 * (0.16 / n) ** 0.5 + 1 / n
    assert abs(split.where("split = 'validation'").count() / n - 0.2) <= tol
    folds = modeling.assign_folds(spark, sf001).groupBy("fold").count().collect()
    assert sorted(r["fold"] for r in folds) == [0, 1, 2, 3, 4]
    assert all(abs(r["count"] / n - 0.2) <= tol for r in folds)


def test_bags_depend_on_the_rows_alone(spark, planted):
    df, _, _ = planted
    small = dict(bags=3, trees=4)
    features = ["x1", "x2", "x3"]
    one, other = (models.bagged_forest(rows, features, "y", **small).transform(df).orderBy("unit_id", "time_in_cycles")
                  .toPandas()["prediction"] for rows in (df, df.orderBy("x3").repartition(7)))
    assert np.allclose(one, other, rtol=0, atol=1e-9)
    drawn = spark.range(100_000).select(models.draws(F.col("id"), 1, 0.9).alias("a"), models.draws(F.col("id"), 2, 0.9).alias("b"))
    mean_a, spread_a, none_a, alike = drawn.agg(F.avg("a"), F.var_samp("a"), F.avg((F.col("a") == 0).cast("int")), F.corr("a", "b")).first()
    assert abs(mean_a - 0.9) < 0.02 and abs(spread_a - 0.9) < 0.03 and abs(none_a - np.exp(-0.9)) < 0.01 and abs(alike) < 0.02


def test_large_fits_get_more_rows_a_task_before_more_tasks():
    from fleetspark.operators.models import task_count
    assert [task_count(n) for n in (0, 1, 50_001, 1_265_000)] == [1, 1, 2, 26]
    assert task_count(12_650_000) == 48
    assert task_count(75_900_000) == 152


def test_diagnostics_leave_readings_where_they_are(spark, sf0001):
    from fleetspark.plans import modeling
    plan = modeling.linear_residuals(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
