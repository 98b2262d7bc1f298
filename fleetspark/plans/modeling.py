"""Named queries for regression diagnostics and remaining-life models.

Train rows are the run-to-failure readings labelled with cycles to failure;
test rows are in-service readings of units with a known true remaining life.
Rows missing any feature are left out; repeated rows count each time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.operators import diagnostics, gaps, labels, ml, models, ordering, spectral
from fleetspark.operators.alerts import alert_rows_per_unit
from fleetspark.schemas import FEATURE_COLUMNS, READING_COLUMNS, REDUCED_COLUMNS, SIGNAL_COLUMNS
from fleetspark.session import cut_lineage, new_workdir
from fleetspark.sources.tables import load
from fleetspark.streaming.versioned import VersionedTable

SEED = 42
RECON_COLUMNS = [f"principal_recon_{c}" for c in SIGNAL_COLUMNS]
MODEL_FEATURES = FEATURE_COLUMNS + RECON_COLUMNS


@contextmanager
def cached(*tables: DataFrame) -> Iterator[tuple[DataFrame, ...]]:
    """Keep tables that many fits read in memory for as long as the block runs."""
    held = tuple(t.persist() for t in tables)
    try:
        yield held
    finally:
        for table in held:
            table.unpersist()


def train_rows(spark: SparkSession, data_dir: str, cols: list[str] = FEATURE_COLUMNS) -> DataFrame:
    df = labels.rul_labels(load(spark, data_dir, "sensor_readings"))
    return ml.complete_rows(df, cols)


def test_rows(spark: SparkSession, data_dir: str, cols: list[str] = FEATURE_COLUMNS) -> DataFrame:
    truth = load(spark, data_dir, "rul_truth")
    df = labels.rul_from_truth(load(spark, data_dir, "sensor_readings_open"), truth)
    return ml.complete_rows(df.where(F.col("rul").isNotNull()), cols)


def _diagnostic_residuals(spark, data_dir):
    readings = load(spark, data_dir, "sensor_readings")
    rows = labels.rul_labels(readings, last=labels.shared_last_cycles(readings))
    return diagnostics.residuals(ml.complete_rows(rows, REDUCED_COLUMNS), REDUCED_COLUMNS, "rul")


# ---------------------------------------------------------------- diagnostics

def linear_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _diagnostic_residuals(spark, data_dir).select("unit_id", "time_in_cycles", "rul", "fitted", "residual")


def residual_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.qq_table(_diagnostic_residuals(spark, data_dir))


def variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = ml.complete_rows(load(spark, data_dir, "sensor_readings"), REDUCED_COLUMNS)
    return diagnostics.variance_inflation(rows, REDUCED_COLUMNS, centered=False)


def durbin_watson(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.durbin_watson(_diagnostic_residuals(spark, data_dir), ["unit_id", "time_in_cycles"])


def breusch_pagan(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.breusch_pagan(_diagnostic_residuals(spark, data_dir), REDUCED_COLUMNS)


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = train_rows(spark, data_dir, REDUCED_COLUMNS)
    variants = {"all_features": REDUCED_COLUMNS,
                "without_nrc": [c for c in REDUCED_COLUMNS if c != "nrc"],
                "without_nc": [c for c in REDUCED_COLUMNS if c != "nc"]}
    return diagnostics.feature_ablation(rows, REDUCED_COLUMNS, "rul", variants, SEED)


def polynomial_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    from fleetspark.operators.polynomial import polynomial_fit
    rows = train_rows(spark, data_dir, REDUCED_COLUMNS)
    return polynomial_fit(rows, REDUCED_COLUMNS, "rul", degree=4)


# ---------------------------------------------------------------- splits and scaling

def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.split_rows(load(spark, data_dir, "sensor_readings"), READING_COLUMNS, 0.2, SEED)


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    df = ml.assign_folds(load(spark, data_dir, "sensor_readings"), READING_COLUMNS, 5, SEED)
    return df.select("unit_id", "time_in_cycles", "fold")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    out = ml.standard_scale(load(spark, data_dir, "sensor_readings"), load(spark, data_dir, "sensor_readings_open"),
                            FEATURE_COLUMNS)
    return out.select("unit_id", *FEATURE_COLUMNS)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    out = ml.minmax_scale(load(spark, data_dir, "sensor_readings"), load(spark, data_dir, "sensor_readings_open"),
                          FEATURE_COLUMNS)
    return out.select("unit_id", *FEATURE_COLUMNS)


# ---------------------------------------------------------------- models scored on in-service readings

def _scored(kind: str, spark: SparkSession, data_dir: str, **params) -> DataFrame:
    train = train_rows(spark, data_dir)
    model = models.fit_model(kind, train, FEATURE_COLUMNS, "rul", SEED, **params)
    return model.transform(test_rows(spark, data_dir)).select("unit_id", "time_in_cycles", "rul", "prediction")


def linear_regression_rul(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored("linear", spark, data_dir)


def random_forest_rul(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored("random_forest", spark, data_dir)


def bagged_forest_rul(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored("bagged_forest", spark, data_dir)


def boosted_trees_rul(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored("boosted_trees", spark, data_dir)


def support_vector_rul(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored("support_vector", spark, data_dir)


def prediction_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = linear_regression_rul(spark, data_dir)
    order = [F.col(c).asc_nulls_first() for c in ["unit_id", "time_in_cycles", "rul", "prediction"]]
    sample = ordering.every_nth(scored, order, 50, limit=50)
    return sample.select("position", "unit_id", "time_in_cycles", F.col("rul").alias("actual"),
                         F.col("prediction").alias("predicted"))


# ---------------------------------------------------------------- evaluation protocols

def _split_train(spark, data_dir):
    return ml.split_rows(train_rows(spark, data_dir), READING_COLUMNS, 0.2, SEED)


def _folded_train(spark, data_dir, k=5):
    return ml.assign_folds(train_rows(spark, data_dir), READING_COLUMNS, k, SEED)


def holdout_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    with cached(_split_train(spark, data_dir), test_rows(spark, data_dir)) as (train, test):
        r = models.holdout_evaluate("linear", train, test, FEATURE_COLUMNS, "rul")
    return spark.createDataFrame(
        [("linear", r["n_train"], r["n_validation"], r["n_test"], r["train_rmse"], r["validation_rmse"],
          r["test_rmse"])],
        "model string, n_train bigint, n_validation bigint, n_test bigint, train_rmse double, "
        "validation_rmse double, test_rmse double")


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    with cached(_folded_train(spark, data_dir), test_rows(spark, data_dir)) as (train, test):
        r = models.cross_validate("boosted_trees", train, test, FEATURE_COLUMNS, "rul")
    return spark.createDataFrame(
        [("boosted_trees", 5, r["mean_train_rmse"], r["mean_validation_rmse"], r["test_rmse"], r["n_test"])],
        "model string, folds int, mean_train_rmse double, mean_validation_rmse double, test_rmse double, "
        "n_test bigint")


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees at three learning rates; the winner has the lowest mean validation RMSE."""
    with cached(_folded_train(spark, data_dir), test_rows(spark, data_dir)) as (train, test):
        results = models.grid_search("boosted_trees", {"stepSize": [0.001, 0.01, 0.1]}, train, test,
                                     FEATURE_COLUMNS, "rul", parallelism=15)
    rows = [(r["stepSize"], r["mean_train_rmse"], r["mean_validation_rmse"], r["test_rmse"], r["is_best"])
            for r in results]
    return spark.createDataFrame(rows,
                                 "learning_rate double, mean_train_rmse double, mean_validation_rmse double, "
                                 "test_rmse double, is_best boolean")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    kinds = ["linear", "random_forest", "bagged_forest", "boosted_trees", "support_vector"]
    with cached(_split_train(spark, data_dir), test_rows(spark, data_dir)) as (train, test):
        results = models.leaderboard(kinds, train, test, FEATURE_COLUMNS, "rul")
    rows = [(r["model"], r["train_rmse"], r["validation_rmse"], r["test_rmse"], r["duration_seconds"]) for r in results]
    return spark.createDataFrame(rows, "model string, train_rmse double, validation_rmse double, "
                                       "test_rmse double, duration_seconds double")


# ---------------------------------------------------------------- denoised feature sets

def per_cycle_features(df: DataFrame) -> DataFrame:
    """Per-cycle rows of the reduced columns with the 14 principal reconstructions attached."""
    values = [c for c in REDUCED_COLUMNS if c not in ("unit_id", "time_in_cycles")]
    return spectral.principal_reconstruction(df, SIGNAL_COLUMNS, keep=values).where(F.col("time_in_cycles").isNotNull())


def _per_cycle_train(spark, data_dir):
    readings = load(spark, data_dir, "sensor_readings")
    return labels.rul_labels(per_cycle_features(readings), last=labels.unit_last_cycle(readings))


def _per_cycle_test(spark, data_dir):
    truth, readings = load(spark, data_dir, "rul_truth"), load(spark, data_dir, "sensor_readings_open")
    df = labels.rul_from_truth(per_cycle_features(readings), truth, last=labels.unit_last_cycle(readings))
    return df.where(F.col("rul").isNotNull())


def _with_peaks(per_cycle: DataFrame) -> DataFrame:
    others = [c for c in per_cycle.columns if c not in ("unit_id", "time_in_cycles")]
    return spectral.peak_reconstruction(per_cycle, SIGNAL_COLUMNS, per_cycle=False, keep=others)


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One boosted-trees model (depth 4) cross-validated on four feature sets."""
    peak_cols = [f"peak_recon_{c}" for c in SIGNAL_COLUMNS]
    variants = [("original", FEATURE_COLUMNS, False), ("peak", FEATURE_COLUMNS + peak_cols, False),
                ("principal", MODEL_FEATURES, False), ("principal_clipped", MODEL_FEATURES, True)]

    def run(variant):
        name, feats, clip = variant
        tr, te = ml.complete_rows(train, feats), ml.complete_rows(test, feats)
        if clip:
            tr, te = labels.clip_rul(tr, 150), labels.clip_rul(te, 150)
        tr = ml.assign_folds(tr, ["unit_id", "time_in_cycles"], 5, SEED)
        r = models.cross_validate("boosted_trees", tr, te, feats, "rul", preset="notebook", parallelism=5)
        return (name, len(feats), r["mean_train_rmse"], r["mean_validation_rmse"], r["test_rmse"])

    with cached(_per_cycle_train(spark, data_dir), _per_cycle_test(spark, data_dir)) as per_cycle:
        with cached(*map(_with_peaks, per_cycle)) as (train, test), ThreadPoolExecutor(len(variants)) as pool:
            rows = list(pool.map(run, variants))
    return spark.createDataFrame(rows, "dataset string, n_features int, mean_train_rmse double, "
                                       "mean_validation_rmse double, test_rmse double")


# ---------------------------------------------------------------- stored model: train, save, score

def train_and_save(spark: SparkSession, data_dir: str, path: str, features: list[str] = MODEL_FEATURES, clip: int | None = None):
    """Train the stored remaining-life model on per-cycle rows of ``data_dir``, labels capped at ``clip`` if given, and save it at ``path``."""
    train = ml.complete_rows(_per_cycle_train(spark, data_dir), features)
    with cached(train if clip is None else labels.clip_rul(train, clip)) as (rows,):
        model = models.fit_boosted_trees(rows, features, "rul", SEED)
    models.save_model(model, path)
    return rows, model


def newest_rul(readings: DataFrame, model) -> DataFrame:
    """(unit_id, time_in_cycles, rul) at each unit's last cycle; rul is null when a feature is missing there."""
    per_cycle = per_cycle_features(readings)
    last = labels.unit_last_cycle(readings, name="time_in_cycles")
    newest = per_cycle.join(last, ["unit_id", "time_in_cycles"])
    scored = models.score_rul(model, ml.complete_rows(newest, models.model_features(model)))
    return last.join(scored.select("unit_id", "rul"), "unit_id", "left")


def train_rul_model(spark: SparkSession, data_dir: str) -> DataFrame:
    path = new_workdir(spark, "rul_model") + "/model"
    rows, model = train_and_save(spark, data_dir, path)
    reloaded = models.load_model(path)
    train_rmse = ml.rmse_value(reloaded.transform(rows), "rul")
    features = models.model_features(reloaded)
    return spark.createDataFrame([(rows.count(), len(features), features, train_rmse)],
                                 "n_rows bigint, n_features int, features array<string>, train_rmse double")


def predict_file_rul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every (unit, cycle) of a raw telemetry file with the stored model; JSON records out."""
    from fleetspark.plans import jobs
    work = new_workdir(spark, "predict_file")
    train_and_save(spark, data_dir, work + "/model")
    lines = load(spark, data_dir, "reading_lines").select("value")
    out = jobs.predict_readings(spark, lines, work + "/model", work + "/predictions")
    return out


def predict_latest_rul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denoise the merged readings target and score each unit's newest reading."""
    from fleetspark.plans import jobs
    work = new_workdir(spark, "predict_latest")
    train_and_save(spark, data_dir, work + "/model", RECON_COLUMNS)
    return jobs.predict_latest(spark, load(spark, data_dir, "reading_changes"), work + "/model", work)


def open_unit_rul_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest reading of each in-service unit scored with the stored model, against its truth."""
    work = new_workdir(spark, "open_eval")
    _, model = train_and_save(spark, data_dir, work + "/model")
    model = models.load_model(work + "/model")
    raw = load(spark, data_dir, "sensor_readings_open")
    truth = load(spark, data_dir, "rul_truth")
    feats = per_cycle_features(raw)
    last = labels.unit_last_cycle(raw).withColumnRenamed("last_cycle", "time_in_cycles")
    newest = feats.join(last, ["unit_id", "time_in_cycles"], "inner")
    complete = ml.complete_rows(newest, MODEL_FEATURES)
    scored = models.score_rul(model, complete, "predicted_rul").select("unit_id", "predicted_rul")
    alerts = alert_rows_per_unit(raw)
    return (last.join(truth, "unit_id", "inner")
            .join(scored, "unit_id", "left").join(alerts, "unit_id", "left")
            .select("unit_id", F.col("time_in_cycles").alias("last_cycle"), F.col("rul").alias("true_rul"),
                    "predicted_rul", (F.col("predicted_rul") - F.col("rul")).alias("error"),
                    F.coalesce("alert_rows", F.lit(0)).cast("long").alias("alert_rows")))


def random_search(spark: SparkSession, data_dir: str, n_iter: int = 100, rounds: int = 100) -> DataFrame:
    """Seeded random search over boosting settings, unit-grouped three-fold, ranked by mean R^2.

    With the defaults this is 300 boosted-tree fits of 100 rounds each.
    """
    return models.random_search(train_rows(spark, data_dir), FEATURE_COLUMNS, "rul", n_iter=n_iter, folds=3,
                                seed=SEED, rounds=rounds)


# ---------------------------------------------------------------- outlook of the fleet

LABEL_CAP = 150


def fleet_rul_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five regressors on labels capped at 150 cycles, where one long-running engine cannot set the scale of the errors."""
    kinds = ["linear", "random_forest", "bagged_forest", "boosted_trees", "support_vector"]
    capped = [labels.clip_rul(rows, LABEL_CAP) for rows in (_split_train(spark, data_dir), test_rows(spark, data_dir))]
    with cached(*capped) as (train, test):
        results = models.leaderboard(kinds, train, test, FEATURE_COLUMNS, "rul")
    columns = ["model", "n_test", "train_rmse", "validation_rmse", "test_rmse"]
    return spark.createDataFrame([tuple(r[c] for c in columns) for r in results],
                                 "model string, n_test bigint, train_rmse double, validation_rmse double, test_rmse double")


def prediction_trend(predictions: DataFrame, last: DataFrame) -> DataFrame:
    """Slope of each unit's predictions over its recent cycles beside the mean slope of all units.

    ``predictions`` has few rows per unit: (unit_id, time_in_cycles, prediction). ``last`` has a row for
    each unit to report. A slope needs two cycles.
    """
    slope = F.when(F.count("*") > 1, F.regr_slope("prediction", "time_in_cycles"))
    points = F.array_sort(F.collect_list(F.struct("time_in_cycles", "prediction")))
    units = cut_lineage(last.join(predictions.groupBy("unit_id").agg(slope.alias("slope"), points.alias("points")), "unit_id", "left"))
    fleet = F.lit(units.agg(F.avg("slope")).first()[0]).cast("double")
    part = lambda name, kind: F.coalesce(F.col("points")[name], F.array().cast(kind))
    return units.select("unit_id", "last_cycle", part("time_in_cycles", "array<bigint>").alias("cycles"),
                        part("prediction", "array<double>").alias("predictions"), "slope", fleet.alias("fleet_slope"),
                        (F.col("slope") < fleet).alias("faster_than_fleet"))


def unit_rul_trend(spark: SparkSession, data_dir: str, cycles: int = 30) -> DataFrame:
    """How fast the predicted remaining life of each in-service unit falls over its last 30 cycles."""
    _, model = train_and_save(spark, data_dir, new_workdir(spark, "trend") + "/model", clip=LABEL_CAP)
    readings = load(spark, data_dir, "sensor_readings_open")
    last = labels.unit_last_cycle(readings)
    recent = per_cycle_features(readings).join(last, "unit_id").where(F.col("time_in_cycles") > F.col("last_cycle") - cycles)
    return prediction_trend(model.transform(ml.complete_rows(recent, MODEL_FEATURES)), last)


def complete_fleet_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remaining life at every cycle of the in-service units, with sensor gaps filled first."""
    _, model = train_and_save(spark, data_dir, new_workdir(spark, "complete_forecast") + "/model")
    values = [c for c in REDUCED_COLUMNS if c not in ("unit_id", "time_in_cycles")]
    filled = cut_lineage(gaps.fill_gaps(load(spark, data_dir, "sensor_readings_open"), values))
    features = ml.complete_rows(spectral.principal_reconstruction(filled, SIGNAL_COLUMNS, per_cycle=False, keep=values), MODEL_FEATURES)
    scored = models.score_rul(model, features).select("unit_id", "time_in_cycles", "rul")
    return filled.join(scored, ["unit_id", "time_in_cycles"], "left").select("unit_id", "time_in_cycles", *values, "filled", "rul")


def hold_out_units(units: DataFrame, share: float = 0.2, seed: int = SEED) -> DataFrame:
    """Adds ``held_out`` for that share of the units, rounded up; the choice depends on the seed and the ids alone."""
    ranked, count = ordering.global_positions(units.select("unit_id"), [F.xxhash64(F.lit(seed), "unit_id"), F.col("unit_id")])
    return ranked.select("unit_id", (F.col("position") < math.ceil(round(count * share, 6))).alias("held_out"))


def retrain_rul_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the stored model with in-service units whose outcome is known; the one that predicts unseen units better is saved."""
    work = new_workdir(spark, "retrained")
    rows, current = train_and_save(spark, data_dir, f"{work}/current")
    known = ml.complete_rows(_per_cycle_test(spark, data_dir), MODEL_FEATURES)
    truth, readings = load(spark, data_dir, "rul_truth"), load(spark, data_dir, "sensor_readings_open")
    units = hold_out_units(readings.select("unit_id").distinct().join(truth, "unit_id", "left_semi"))
    columns = ["unit_id", *MODEL_FEATURES, "rul"]
    with cached(known.join(units, "unit_id"), rows.select(*columns)) as (known, before):
        held_out = known.where("held_out")
        after = before.union(known.where("not held_out").select(*columns))
        results = [("current", current, before.count()),
                   ("retrained", models.fit_boosted_trees(after, MODEL_FEATURES, "rul", SEED), after.count())]
        capped = labels.clip_rul(held_out, LABEL_CAP)
        errors = [ml.rmse_value(m.transform(capped).withColumn("prediction", F.least("prediction", F.lit(float(LABEL_CAP)))), "rul")
                  for _, m, _ in results]
        n_rows = held_out.count()
    better = int(None not in errors and errors[1] < errors[0])
    # The saved model is what the newest committed pointer names, so a run that stops here leaves the one before in use.
    if better:
        models.save_model(results[1][1], f"{work}/retrained")
    VersionedTable(spark, f"{work}/saved").commit(1, spark.createDataFrame([(f"{work}/{results[better][0]}",)], "path string"))
    n_units = units.where("held_out").count()
    return spark.createDataFrame(
        [(name, n_train, n_units, n_rows, error, k == better) for k, ((name, _, n_train), error) in enumerate(zip(results, errors))],
        "model string, n_train bigint, n_holdout_units bigint, n_holdout bigint, holdout_rmse double, is_saved boolean")
