"""Cross-product sums of many columns in one pass.

Each task turns its rows into a few small k-by-k matrices with NumPy (one
matrix product per batch), and Spark adds the task results element by
element with a grouped sum: data moved is tasks x k^2 numbers, whatever the
row count. The driver receives only the final k^2 sums.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetspark.session import ship_package

_PARTIAL_SCHEMA = T.StructType([T.StructField("idx", T.IntegerType()), T.StructField("val", T.DoubleType())])


def _reduce(partials: DataFrame, size: int) -> np.ndarray:
    rows = partials.groupBy("idx").agg(F.sum("val").alias("val")).collect()
    out = np.zeros(size)
    for r in rows:
        out[r["idx"]] = r["val"]
    return out


def summed_arrays(partials: DataFrame, fan_in: int = 16) -> np.ndarray:
    """Sum of the arrays of equal length in the column ``sums``, one per task.

    Up to ``fan_in`` groups of tasks are added up on the cluster first, so that only as many arrays reach the driver.
    """
    def add(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"sums": [np.sum(np.stack(pdf["sums"].to_list()), axis=0)]})

    groups = partials.select("sums", (F.spark_partition_id() % fan_in).alias("part")).groupBy("part")
    return np.sum([r["sums"] for r in groups.applyInPandas(add, "sums array<double>").collect()], axis=0)


def column_means(df: DataFrame, cols: list[str]) -> np.ndarray:
    """Means of the present (not null, not NaN) values of each column."""
    row = df.agg(*[F.avg(F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))).alias(f"m{i}")
                   for i, c in enumerate(cols)]).first()
    return np.array([np.nan if row[f"m{i}"] is None else row[f"m{i}"] for i in range(len(cols))])


def pairwise_moments(df: DataFrame, cols: list[str], center: np.ndarray) -> dict[str, np.ndarray]:
    """Pairwise-complete sums of centred values.

    Returns k-by-k matrices: n (rows where both present), sa (sum of column i
    over those rows), saa (sum of squares of i over them) and sab (sum of
    products).
    """
    k = len(cols)
    c = np.nan_to_num(np.asarray(center, dtype=float))

    def part(batches):
        n = np.zeros((k, k)); sa = np.zeros((k, k)); saa = np.zeros((k, k)); sab = np.zeros((k, k))
        for pdf in batches:
            x = pdf.to_numpy(dtype=float, na_value=np.nan) - c
            m = (~np.isnan(x)).astype(float)
            xz = np.where(m > 0, x, 0.0)
            n += m.T @ m
            sa += xz.T @ m
            saa += (xz * xz).T @ m
            sab += xz.T @ xz
        flat = np.concatenate([n.ravel(), sa.ravel(), saa.ravel(), sab.ravel()])
        yield pd.DataFrame({"idx": np.arange(len(flat), dtype=np.int32), "val": flat})

    ship_package(df.sparkSession)
    selected = df.select(*[F.col(x).cast("double").alias(x) for x in cols])
    total = _reduce(selected.mapInPandas(part, _PARTIAL_SCHEMA), 4 * k * k)
    n, sa, saa, sab = (total[i * k * k:(i + 1) * k * k].reshape(k, k) for i in range(4))
    return {"n": n, "sa": sa, "saa": saa, "sab": sab}


def gram(df: DataFrame, cols: list[str], center: np.ndarray | None = None) -> tuple[float, np.ndarray, np.ndarray]:
    """(row count, column sums, cross-product matrix) of centred columns over complete rows.

    Rows with a null or NaN in any of ``cols`` are skipped.
    """
    k = len(cols)
    c = np.zeros(k) if center is None else np.asarray(center, dtype=float)

    def part(batches):
        count = 0.0
        s = np.zeros(k)
        g = np.zeros((k, k))
        for pdf in batches:
            x = pdf.to_numpy(dtype=float, na_value=np.nan)
            x = x[~np.isnan(x).any(axis=1)] - c
            count += len(x)
            s += x.sum(axis=0)
            g += x.T @ x
        flat = np.concatenate([[count], s, g.ravel()])
        yield pd.DataFrame({"idx": np.arange(len(flat), dtype=np.int32), "val": flat})

    ship_package(df.sparkSession)
    selected = df.select(*[F.col(x).cast("double").alias(x) for x in cols])
    total = _reduce(selected.mapInPandas(part, _PARTIAL_SCHEMA), 1 + k + k * k)
    return total[0], total[1:1 + k], total[1 + k:].reshape(k, k)
