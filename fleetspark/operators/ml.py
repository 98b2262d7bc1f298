"""Splits, folds, scalers and least squares for remaining-life models.

Splits and folds are pure functions of a seed and the row's values (a 64-bit
hash), so they do not depend on partitioning, row order or reruns, and
identical rows land on the same side.

Least squares is solved from centred cross-products aggregated over the
cluster (``moments.gram``): only a (k+1)-square matrix reaches the driver.
Columns are equilibrated before a minimum-norm solve, so collinear
regressors still give the unique least-squares fitted values.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.columns import is_missing
from fleetspark.operators.moments import column_means, gram

_UNIT = float(2 ** 53)


def row_uniform(cols: list[str], seed: int) -> Column:
    """A uniform number in [0, 1) determined by the seed and the values of ``cols``."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(2 ** 53).cast("long")).cast("double") / F.lit(_UNIT)


def split_rows(df: DataFrame, cols: list[str], fraction: float = 0.2, seed: int = 42,
               name: str = "split") -> DataFrame:
    """Label each row 'validation' (share ``fraction``) or 'train'."""
    return df.withColumn(name, F.when(row_uniform(cols, seed) < fraction, F.lit("validation"))
                         .otherwise(F.lit("train")))


def assign_folds(df: DataFrame, cols: list[str], k: int = 5, seed: int = 42, name: str = "fold") -> DataFrame:
    """Assign fold 0 .. k-1 to each row."""
    return df.withColumn(name, F.floor(row_uniform(cols, seed + 1_000_003) * k).cast("int"))


def complete_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with no null or NaN in ``cols``."""
    cond = None
    for c in cols:
        m = is_missing(c, df.schema[c].dataType)
        cond = m if cond is None else cond | m
    return df.where(~cond) if cond is not None else df


def _present_stats(train: DataFrame, cols: list[str], kinds) -> dict:
    exprs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        x = F.when(~F.isnan(x), x)
        for k, fn in kinds.items():
            exprs.append(fn(x).alias(f"{k}{i}"))
    return train.agg(*exprs).first().asDict()


def standard_scale(train: DataFrame, df: DataFrame, cols: list[str]) -> DataFrame:
    """(x - mean) / population deviation, fitted on ``train``; sd 0 maps to 0; null and NaN kept."""
    stats = _present_stats(train, cols, {"m": F.avg, "s": F.stddev_pop})
    out = df
    for i, c in enumerate(cols):
        mean, sd = stats[f"m{i}"], stats[f"s{i}"]
        x = F.col(c).cast("double")
        scaled = (F.when(x.isNull(), F.lit(None).cast("double")).when(F.isnan(x), x)
                  .when(F.lit(sd is None or sd == 0), F.lit(0.0))
                  .otherwise((x - F.lit(mean)) / F.lit(sd if sd else 1.0)))
        out = out.withColumn(c, scaled)
    return out


def minmax_scale(train: DataFrame, df: DataFrame, cols: list[str]) -> DataFrame:
    """(x - min) / (max - min), fitted on ``train``, not clipped; constant maps to 0."""
    stats = _present_stats(train, cols, {"lo": F.min, "hi": F.max})
    out = df
    for i, c in enumerate(cols):
        lo, hi = stats[f"lo{i}"], stats[f"hi{i}"]
        x = F.col(c).cast("double")
        span = None if lo is None or hi is None else hi - lo
        scaled = (F.when(x.isNull(), F.lit(None).cast("double")).when(F.isnan(x), x)
                  .when(F.lit(not span), F.lit(0.0))
                  .otherwise((x - F.lit(lo if lo is not None else 0.0)) / F.lit(span if span else 1.0)))
        out = out.withColumn(c, scaled)
    return out


@dataclass
class LinearFit:
    """A least-squares fit: prediction = intercept + sum(coef * feature)."""

    features: list[str]
    coef: list[float]
    intercept: float
    n: int
    stats: dict = field(default_factory=dict)

    def prediction(self) -> Column:
        expr = F.lit(self.intercept)
        for c, b in zip(self.features, self.coef):
            expr = expr + F.lit(float(b)) * F.col(c).cast("double")
        return expr

    def transform(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        return df.withColumn(name, self.prediction())

    def to_json(self) -> str:
        return json.dumps({"features": self.features, "coef": list(map(float, self.coef)),
                           "intercept": float(self.intercept), "n": int(self.n)})

    @staticmethod
    def from_json(text: str) -> "LinearFit":
        d = json.loads(text)
        return LinearFit(d["features"], d["coef"], d["intercept"], d["n"])

    def save(self, spark, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "model string").coalesce(1).write.mode("overwrite").json(path)

    @staticmethod
    def load(spark, path: str) -> "LinearFit":
        return LinearFit.from_json(spark.read.json(path).first()["model"])


def _solve(cxx: np.ndarray, cxy: np.ndarray) -> np.ndarray:
    d = np.sqrt(np.clip(np.diag(cxx), 0, None))
    d[d == 0] = 1.0
    scaled = cxx / np.outer(d, d)
    gamma, *_ = np.linalg.lstsq(scaled, cxy / d, rcond=1e-12)
    return gamma / d


def centred_moments(df: DataFrame, cols: list[str]):
    """(n, means, centred cross-product matrix) over rows complete in ``cols``."""
    center = np.nan_to_num(column_means(df, cols))
    n, s, g = gram(df, cols, center)
    if n == 0:
        return 0, center, np.zeros((len(cols), len(cols)))
    mean_shift = s / n
    c = g - np.outer(s, s) / n
    return int(n), center + mean_shift, c


def fit_least_squares(df: DataFrame, features: list[str], label: str, intercept: bool = True) -> LinearFit:
    """Least squares of ``label`` on ``features`` over complete rows."""
    cols = features + [label]
    n, means, c = centred_moments(df, cols)
    k = len(features)
    if intercept:
        beta = _solve(c[:k, :k], c[:k, k])
        b0 = float(means[k] - means[:k] @ beta)
        rss = float(c[k, k] - c[k, :k] @ beta)
        tss = float(c[k, k])
    else:
        raw = c + n * np.outer(means, means)
        beta = _solve(raw[:k, :k], raw[:k, k])
        b0 = 0.0
        rss = float(raw[k, k] - raw[k, :k] @ beta)
        tss = float(raw[k, k])
    r2 = 1.0 - rss / tss if tss > 0 else None
    return LinearFit(features, [float(b) for b in beta], b0, n, {"rss": rss, "tss": tss, "r2": r2})


def rmse(df: DataFrame, label: str, prediction: str = "prediction", by: str | None = None) -> DataFrame:
    """Root mean squared error, overall or per group."""
    err = F.sqrt(F.avg(F.pow(F.col(label).cast("double") - F.col(prediction), 2))).alias("rmse")
    return df.groupBy(by).agg(err) if by else df.agg(err)


def rmse_value(df: DataFrame, label: str, prediction: str = "prediction") -> float | None:
    return rmse(df, label, prediction).first()["rmse"]


def assemble_features(df: DataFrame, label: str, exclude: list[str] | None = None, out: str = "features"):
    """Every column except the label and ``exclude`` (the unit by default) as one vector column."""
    from pyspark.ml.feature import VectorAssembler
    skip = set([label] + (exclude if exclude is not None else ["unit_id"]))
    inputs = [c for c in df.columns if c not in skip]
    return VectorAssembler(inputCols=inputs, outputCol=out).transform(df), inputs
