"""Remaining-life regressors and their evaluation protocols.

Forests are MLlib estimators, boosted trees come from ``operators.boosting``. Two
estimators MLlib lacks are built here from Spark jobs: a bagged ensemble of random forests (row bootstrap and a
feature subset per bag, predictions averaged), and epsilon-insensitive
support vector regression on random Fourier features of an RBF kernel
(Rahimi and Recht, 2007), solved by Newton steps on the squared
epsilon-insensitive loss whose gradient and Hessian are summed per task.
"""

from __future__ import annotations

import math
import time
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.errors import AnalysisException
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetspark.operators.boosting import BoostedTrees, BoostedTreesModel, fit_together, task_count
from fleetspark.operators.ml import fit_least_squares, rmse, rmse_value
from fleetspark.operators.moments import summed_arrays
from fleetspark.session import ship_package

# Boosting presets. "saved" is the stored scoring model's recipe and the default.
BOOSTING_PRESETS = {
    "saved": dict(maxIter=100, stepSize=0.05, maxDepth=3, minInstancesPerNode=5, featureSubsetStrategy="0.7"),
    "notebook": dict(maxIter=100, stepSize=0.05, maxDepth=4, minInstancesPerNode=5, featureSubsetStrategy="0.7"),
    "warehouse": dict(maxIter=100, stepSize=0.05, maxDepth=3, minInstancesPerNode=5, featureSubsetStrategy="0.7"),
}
# Tuned forest: 30 trees, depth 5, one row per leaf, every feature at each split.
FOREST_TUNED = dict(numTrees=30, maxDepth=5, minInstancesPerNode=1, featureSubsetStrategy="all")
# Tuned bagging: 20 bags of 90% rows (with replacement) and 80% features; forests of 100 trees.
BAGGING_TUNED = dict(bags=20, row_fraction=0.9, feature_fraction=0.8, trees=100, max_depth=5, min_leaf=2)
# Tuned support vector regression: RBF kernel, C 500, gamma 0.01, epsilon 2.
SVR_TUNED = dict(c=500.0, gamma=0.01, epsilon=2.0)


def _assembled(features: list[str], out: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=features, outputCol=out, handleInvalid="error")


def boosted_trees(features: list[str], label: str, seed: int = 42, preset: str = "saved", **overrides) -> BoostedTrees:
    return BoostedTrees(features, label, seed, **{**BOOSTING_PRESETS[preset], **overrides})


def fit_boosted_trees(train: DataFrame, features: list[str], label: str, seed: int = 42, **params) -> BoostedTreesModel:
    return boosted_trees(features, label, seed, **params).fit(train)


def by_value(rows: DataFrame, cols: list[str]) -> DataFrame:
    """The given columns in partitions worth a task each, whose rows and order depend on values alone."""
    return rows.select(*cols).repartition(task_count(rows.count()), *cols).sortWithinPartitions(*cols)


def random_forest(features: list[str], label: str, seed: int = 42, **params) -> Pipeline:
    params = {**FOREST_TUNED, **params}
    rf = RandomForestRegressor(featuresCol="features", labelCol=label, predictionCol="prediction",
                               seed=seed, bootstrap=True, subsamplingRate=1.0, **params)
    return Pipeline(stages=[_assembled(features), rf])


@dataclass
class BaggedForestModel:
    bags: list  # (feature names, fitted PipelineModel)

    def transform(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        out = df
        for i, (cols, model) in enumerate(self.bags):
            assembled = VectorAssembler(inputCols=cols, outputCol="features")
            out = (model.stages[-1].setFeaturesCol("features").setPredictionCol(f"_bag{i}")
                   .transform(assembled.transform(out)).drop("features"))
        mean = sum((F.col(f"_bag{i}") for i in range(len(self.bags))), F.lit(0.0)) / len(self.bags)
        return out.withColumn(name, mean).drop(*[f"_bag{i}" for i in range(len(self.bags))])


def bagged_forest(train: DataFrame, features: list[str], label: str, seed: int = 42, parallelism: int = 8,
                  **params) -> BaggedForestModel:
    """Average of forests, each on a bootstrap of rows and a random subset of features.

    All bags read one cached table and weigh its rows by how often they drew them, so the same
    rows give the same model in any order. Their forests are fitted as concurrent Spark jobs.
    """
    from concurrent.futures import ThreadPoolExecutor

    p = {**BAGGING_TUNED, **params}
    rng = np.random.default_rng(seed)
    k = max(1, int(p["feature_fraction"] * len(features)))
    plans = [[features[i] for i in sorted(rng.choice(len(features), size=k, replace=False))]
             for _ in range(p["bags"])]

    rows = by_value(train, [*features, label]).withColumn("_row", F.monotonically_increasing_id()).persist()

    def fit(b):
        cols = plans[b]
        drawn = rows.withColumn("_draws", draws(F.col("_row"), seed + b, p["row_fraction"])).where("_draws > 0")
        rf = random_forest(cols, label, seed + b, numTrees=p["trees"], maxDepth=p["max_depth"],
                           minInstancesPerNode=p["min_leaf"], featureSubsetStrategy="all", weightCol="_draws")
        return cols, rf.fit(drawn)

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            return BaggedForestModel(list(pool.map(fit, range(p["bags"]))))
    finally:
        rows.unpersist()


def draws(row: Column, seed: int, fraction: float) -> Column:
    """How often a bootstrap that draws ``fraction`` of all rows takes this one: a Poisson number from the row's hash."""
    uniform = F.pmod(F.xxhash64(row, F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    chance = total = math.exp(-fraction)
    limits = []
    while chance > 1e-15 or len(limits) < fraction:
        limits.append(total)
        chance *= fraction / len(limits)
        total += chance
    return sum(((uniform >= limit).cast("double") for limit in limits), F.lit(0.0))


# ------------------------------------------------------------ support vector regression

@dataclass
class SupportVectorModel:
    features: list[str]
    means: np.ndarray
    sds: np.ndarray
    w_rff: np.ndarray | None  # (D, k) frequencies; None for the linear kernel
    b_rff: np.ndarray | None  # (D,) phases
    weights: np.ndarray  # (D + 1,) last is the bias

    def _phi(self, pdf: pd.DataFrame) -> np.ndarray:
        z = (pdf[self.features].to_numpy(dtype=float) - self.means) / self.sds
        if self.w_rff is None:
            return np.hstack([z, np.ones((len(z), 1))])
        d = len(self.b_rff)
        phi = np.sqrt(2.0 / d) * np.cos(z @ self.w_rff.T + self.b_rff)
        return np.hstack([phi, np.ones((len(z), 1))])

    def transform(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        ship_package(df.sparkSession)
        schema = T.StructType(df.schema.fields + [T.StructField(name, T.DoubleType())])
        model = self

        def run(batches):
            for pdf in batches:
                pdf[name] = model._phi(pdf) @ model.weights
                yield pdf

        return df.mapInPandas(run, schema)


def _svr_loss_parts(r: np.ndarray, epsilon: float, delta: float):
    """Smoothed epsilon-insensitive loss: 0 inside the tube, quadratic for ``delta`` past it, then linear.

    Returns (loss, derivative, second derivative) per residual.
    """
    excess = np.abs(r) - epsilon
    sign = np.sign(r)
    loss = np.where(excess <= 0, 0.0, np.where(excess <= delta, excess ** 2 / (2 * delta), excess - delta / 2))
    deriv = np.where(excess <= 0, 0.0, np.where(excess <= delta, excess / delta, 1.0)) * sign
    curv = np.where((excess > 0) & (excess <= delta), 1.0 / delta, 0.0)
    return loss, deriv, curv


def support_vector_regression(train: DataFrame, features: list[str], label: str, c: float = 500.0,
                              gamma: float = 0.01, epsilon: float = 2.0, components: int = 300,
                              seed: int = 42, max_iter: int = 30, delta: float = 1.0,
                              tol: float = 1e-6, kernel: str = "rbf") -> SupportVectorModel:
    """Minimise 0.5 |w|^2 + C sum loss_eps(y - f(x)).

    With the ``rbf`` kernel f is linear in random Fourier features, with the ``linear`` kernel in the
    standardised features themselves; ``gamma`` and ``components`` then play no part.

    The loss is the epsilon-insensitive absolute loss, smoothed to a quadratic
    over a band of width ``delta`` past the tube so Newton steps apply; each row
    pulls with at most C. Features are standardised with the train means and
    population deviations. Each iteration sums the loss, gradient and Hessian
    per task, adds the tasks' arrays up in a tree and backtracks on the objective, so
    the driver holds a few arrays of (D+1)^2 numbers.
    """
    ship_package(train.sparkSession)
    stats = train.agg(*[F.avg(f).alias(f"m{i}") for i, f in enumerate(features)],
                      *[F.stddev_pop(f).alias(f"s{i}") for i, f in enumerate(features)]).first()
    means = np.array([stats[f"m{i}"] for i in range(len(features))], dtype=float)
    sds = np.array([stats[f"s{i}"] or 1.0 for i in range(len(features))], dtype=float)
    sds[sds == 0] = 1.0
    rng = np.random.default_rng(seed)
    w_rff = b_rff = None
    if kernel == "rbf":
        w_rff = rng.normal(0.0, np.sqrt(2.0 * gamma), size=(components, len(features)))
        b_rff = rng.uniform(0.0, 2 * np.pi, size=components)
    elif kernel != "linear":
        raise ValueError(f"unknown kernel {kernel}")
    dim = (len(features) if w_rff is None else components) + 1
    model = SupportVectorModel(features, means, sds, w_rff, b_rff, np.zeros(dim))
    data = train.select(*features, F.col(label).cast("double").alias("_y")).persist()
    reg = np.eye(dim)
    reg[-1, -1] = 0.0  # the bias is not penalised

    def evaluate(weights, width: float, second_order: bool):
        def part(batches):
            grad = np.zeros(dim)
            hess = np.zeros((dim, dim)) if second_order else None
            loss = 0.0
            for pdf in batches:
                phi = model._phi(pdf)
                r = pdf["_y"].to_numpy(dtype=float) - phi @ weights
                lv, dv, cv = _svr_loss_parts(r, epsilon, width)
                loss += float(lv.sum())
                grad -= phi.T @ dv
                if second_order:
                    active = cv > 0
                    if active.any():
                        pa = phi[active]
                        hess += (pa * cv[active, None]).T @ pa
            parts = [[loss], grad] + ([hess.ravel()] if second_order else [])
            yield pd.DataFrame({"sums": [np.concatenate(parts)]})

        total = summed_arrays(data.mapInPandas(part, "sums array<double>"))
        obj = 0.5 * weights @ reg @ weights + c * total[0]
        grad = reg @ weights + c * total[1:1 + dim]
        hess = reg + c * total[1 + dim:].reshape(dim, dim) if second_order else None
        return obj, grad, hess

    # A narrow band holds few rows at first and says little about the way to go. So the fit starts at the mean, and the
    # band narrows as it gets closer.
    mean, spread = (v or 0.0 for v in data.agg(F.avg("_y"), F.stddev_pop("_y")).first())
    widths = [delta * 5.0**k for k in range(max(0, math.ceil(math.log(max(spread, delta) / delta, 5))), -1, -1)]
    weights = np.r_[np.zeros(dim - 1), mean]
    for width in widths:
        obj, grad, hess = evaluate(weights, width, True)
        for _ in range(max_iter):
            # A tiny ridge keeps the system solvable when few rows sit in the quadratic band.
            step = np.linalg.solve(hess + 1e-6 * np.eye(dim), grad)
            alpha, accepted = 1.0, False
            for _ in range(20):
                candidate = weights - alpha * step
                # A full step is mostly accepted, and the next step starts from its gradient and Hessian.
                new_obj, new_grad, new_hess = evaluate(candidate, width, alpha == 1.0)
                if new_obj <= obj - 1e-4 * alpha * float(grad @ step):
                    accepted = True
                    break
                alpha /= 2
            if not accepted:
                break
            weights = candidate
            if obj - new_obj <= (tol if width == delta else 1e-2) * max(1.0, abs(obj)):
                break
            obj, grad, hess = (new_obj, new_grad, new_hess) if alpha == 1.0 else evaluate(weights, width, True)
    model.weights = weights
    data.unpersist()
    return model


# ------------------------------------------------------------ fitting by name

def fit_model(kind: str, train: DataFrame, features: list[str], label: str, seed: int = 42, **params):
    """Fit a model by name; the result has ``transform(df)`` adding ``prediction``."""
    if kind == "linear":
        return fit_least_squares(train, features, label)
    if kind == "random_forest":
        return random_forest(features, label, seed, **params).fit(train)
    if kind == "bagged_forest":
        return bagged_forest(train, features, label, seed, **params)
    if kind == "boosted_trees":
        return fit_boosted_trees(train, features, label, seed, **params)
    if kind == "support_vector":
        return support_vector_regression(train, features, label, seed=seed, **{**SVR_TUNED, **params})
    raise ValueError(f"unknown model {kind}")


def holdout_evaluate(kind: str, train: DataFrame, test: DataFrame, features: list[str], label: str,
                     split_col: str = "split", seed: int = 42, **params) -> dict:
    """Fit on the 'train' rows of ``train``; RMSE on them, on 'validation' rows and on ``test``."""
    start = time.time()
    fit_rows = train.where(F.col(split_col) == "train")
    val_rows = train.where(F.col(split_col) == "validation")
    model = fit_model(kind, fit_rows, features, label, seed, **params)
    result = {
        "n_train": fit_rows.count(), "n_validation": val_rows.count(), "n_test": test.count(),
        "train_rmse": rmse_value(model.transform(fit_rows), label),
        "validation_rmse": rmse_value(model.transform(val_rows), label),
        "test_rmse": rmse_value(model.transform(test), label),
    }
    result["duration_seconds"] = time.time() - start
    return result


def cross_validate_many(configs: list[dict], train: DataFrame, test: DataFrame, features: list[str], label: str,
                        folds: int = 5, fold_col: str = "fold", seed: int = 42, parallelism: int = 8) -> list[dict]:
    """Cross-validate several parameter sets, with a fit for each set and fold.

    Boosted trees are all fitted together, other models as concurrent Spark jobs.
    Each entry of ``configs`` is {"kind": ..., **params}. Returns, per entry,
    mean train and validation RMSE, the last fold model's test RMSE and n_test.
    """
    from concurrent.futures import ThreadPoolExecutor

    train, test = train.select(*dict.fromkeys([*features, label, fold_col])), test.select(*dict.fromkeys([*features, label]))
    fits = [({**config}, f) for config in configs for f in range(folds)]
    others = [train.where(F.col(fold_col) != f) for f in range(folds)]
    boosted = [(boosted_trees(features, label, seed, **{k: v for k, v in config.items() if k != "kind"}), others[f])
               for config, f in fits if config["kind"] == "boosted_trees"]
    fitted = iter(fit_together(boosted) if boosted else [])
    known = [next(fitted) if config["kind"] == "boosted_trees" else None for config, _ in fits]

    def run(fit):
        (config, f), model = fit
        if model is None:
            model = fit_model(config.pop("kind"), others[f], features, label, seed, **config)
        scored = model.transform(train.withColumn("held_out", F.col(fold_col) == f))
        errors = {r["held_out"]: r["rmse"] for r in rmse(scored, label, by="held_out").collect()}
        return errors.get(False), errors.get(True), rmse_value(model.transform(test), label) if f == folds - 1 else None

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(run, zip(fits, known)))
    n_test = test.count()
    out = []
    for i in range(len(configs)):
        scores = results[i * folds:(i + 1) * folds]
        out.append({"mean_train_rmse": float(np.mean([s[0] for s in scores])),
                    "mean_validation_rmse": float(np.mean([s[1] for s in scores])),
                    "test_rmse": scores[-1][2], "n_test": n_test})
    return out


def cross_validate(kind: str, train: DataFrame, test: DataFrame, features: list[str], label: str,
                   folds: int = 5, fold_col: str = "fold", seed: int = 42, parallelism: int = 8, **params) -> dict:
    """Mean train and validation RMSE over folds; test RMSE from the last fold's model."""
    return cross_validate_many([{"kind": kind, **params}], train, test, features, label, folds, fold_col, seed,
                               parallelism)[0]


def save_model(model: BoostedTreesModel | PipelineModel, path: str) -> None:
    if isinstance(model, BoostedTreesModel):
        model.save(SparkSession.active(), path)
    else:
        model.write().overwrite().save(path)


def load_model(path: str) -> BoostedTreesModel | PipelineModel:
    try:
        return BoostedTreesModel.load(SparkSession.active(), path)
    except AnalysisException:  # no boosted trees there
        return PipelineModel.load(path)


def model_features(model: BoostedTreesModel | PipelineModel) -> list[str]:
    """The feature list stored with a model."""
    return list(model.features if isinstance(model, BoostedTreesModel) else model.stages[0].getInputCols())


def score_rul(model, df: DataFrame, name: str = "rul") -> DataFrame:
    """Integer remaining life: the prediction rounded half to even, not clamped."""
    return model.transform(df).withColumn(name, F.bround("prediction").cast("long"))


# ------------------------------------------------------------ random search

# Boosting search space: uniform draws within these inclusive ranges.
BOOSTING_SPACE = {
    "learning_rate": (0.01, 0.2),
    "max_depth": (3, 10),
    "min_rows_per_leaf": (1, 5),
    "row_fraction": (0.6, 1.0),
    "feature_fraction": (0.6, 1.0),
    "min_gain": (0.0, 0.5),
}


def draw_candidates(n_iter: int, seed: int = 42, space: dict = BOOSTING_SPACE) -> list[dict]:
    """Seeded uniform draws from the space (integers for depth and leaf size)."""
    rng = np.random.default_rng(seed)
    out = []
    for i in range(n_iter):
        c = {}
        for name, (lo, hi) in space.items():
            c[name] = int(rng.integers(lo, hi + 1)) if isinstance(lo, int) else float(rng.uniform(lo, hi))
        c["candidate"] = i + 1
        out.append(c)
    return out


def r2_value(df: DataFrame, label: str, prediction: str = "prediction") -> float | None:
    row = df.agg(F.sum(F.pow(F.col(label) - F.col(prediction), 2)).alias("sse"),
                 F.var_pop(label).alias("v"), F.count("*").alias("n")).first()
    if not row["n"] or not row["v"]:
        return None
    return 1.0 - row["sse"] / (row["v"] * row["n"])


def random_search(train: DataFrame, features: list[str], label: str, n_iter: int = 100, folds: int = 3,
                  group_col: str = "unit_id", seed: int = 42, rounds: int = 100,
                  parallelism: int = 8) -> DataFrame:
    """Cross-validate seeded boosting candidates with folds that keep each group whole; rank by mean R^2.

    Every (candidate, fold) fit is its own concurrent Spark job. MLlib's
    minimum information gain stands in for the minimum split gain.
    """
    from concurrent.futures import ThreadPoolExecutor

    from fleetspark.operators.ml import row_uniform

    spark = train.sparkSession
    folded = train.withColumn("_fold", F.floor(row_uniform([group_col], seed) * folds).cast("int")).persist()
    candidates = draw_candidates(n_iter, seed)

    def run(task):
        c, f = task
        params = dict(maxIter=rounds, stepSize=c["learning_rate"], maxDepth=min(c["max_depth"], 30),
                      minInstancesPerNode=c["min_rows_per_leaf"], subsamplingRate=c["row_fraction"],
                      featureSubsetStrategy=str(c["feature_fraction"]), minInfoGain=c["min_gain"])
        fit_rows = folded.where(F.col("_fold") != f)
        model = fit_boosted_trees(fit_rows, features, label, seed, **params)
        return (c["candidate"], f), r2_value(model.transform(folded.where(F.col("_fold") == f)), label)

    tasks = [(c, f) for c in candidates for f in range(folds)]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        scores = dict(pool.map(run, tasks))
    folded.unpersist()
    rows = []
    for c in candidates:
        vals = [scores[(c["candidate"], f)] for f in range(folds) if scores[(c["candidate"], f)] is not None]
        rows.append((c["candidate"], c["learning_rate"], c["max_depth"], c["min_rows_per_leaf"], c["row_fraction"],
                     c["feature_fraction"], c["min_gain"], float(np.mean(vals)) if vals else None))
    ranked = sorted(rows, key=lambda r: (-(r[7] if r[7] is not None else -np.inf), r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(ranked)}
    return spark.createDataFrame(
        [(*r, rank[r[0]]) for r in rows],
        "candidate int, learning_rate double, max_depth int, min_rows_per_leaf int, row_fraction double, "
        "feature_fraction double, min_gain double, mean_r2 double, rank int")


def grid_search(kind: str, grid: dict[str, list], train: DataFrame, test: DataFrame, features: list[str],
                label: str, folds: int = 5, fold_col: str = "fold", seed: int = 42,
                parallelism: int = 8) -> list[dict]:
    """Cross-validate every combination of the grid; the best has the lowest mean validation RMSE.

    Returns one dict per combination with its parameters, the three RMSEs and ``is_best``.
    """
    import itertools
    names = list(grid)
    combos = [dict(zip(names, values)) for values in itertools.product(*[grid[n] for n in names])]
    results = cross_validate_many([{"kind": kind, **c} for c in combos], train, test, features, label, folds,
                                  fold_col, seed, parallelism)
    best = min(range(len(combos)), key=lambda i: (results[i]["mean_validation_rmse"],
                                                  tuple(combos[i][n] for n in names)))
    return [{**c, **r, "is_best": i == best} for i, (c, r) in enumerate(zip(combos, results))]


def leaderboard(kinds: list[str], train: DataFrame, test: DataFrame, features: list[str], label: str,
                split_col: str = "split", seed: int = 42, params: dict | None = None) -> list[dict]:
    """Hold-out evaluation of several models, one after another so their run times compare fairly."""
    params = params or {}
    rows = []
    for kind in kinds:
        r = holdout_evaluate(kind, train, test, features, label, split_col, seed, **params.get(kind, {}))
        rows.append({"model": kind, **r})
    return rows
