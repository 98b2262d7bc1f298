"""Distance between the distributions of the same columns in two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.columns import present
from fleetspark.operators.ordering import running_totals


def distribution_distance(first: DataFrame, second: DataFrame, cols: list[str], names: tuple[str, str] = ("first", "second")) -> DataFrame:
    """Per column: values present and missing on both sides, and the two-sample Kolmogorov-Smirnov statistic.

    Values are counted before they are sorted, so many repeats of one value are one row. The
    running counts of both sides then stand beside each other at every value; their greatest
    difference as shares is the distance, null if a side has no value. Null and NaN are missing.
    """
    a, b = names

    def long(df: DataFrame, own: int) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(k).alias("column"), present(F.col(c).cast("double")).alias("value")) for k, c in enumerate(cols)])
        sides = [F.lit(int(own == k)).cast("long").alias(n) for k, n in enumerate(names)]
        return df.select(F.inline(pairs)).select("*", *sides)

    counts = long(first, 0).union(long(second, 1)).groupBy("column", "value").agg(F.sum(a).alias(a), F.sum(b).alias(b)).persist()
    sums = counts.groupBy("column").agg(*[F.coalesce(F.sum(F.when(side, F.col(n))), F.lit(0)).alias(f"{n}_{kind}") for n in names for kind, side in (
        ("values", F.col("value").isNotNull()), ("missing", F.col("value").isNull()))]).collect()
    sizes = {r["column"]: r for r in sums}
    totals = running_totals(counts.where("value is not null"), [F.col("column"), F.col("value")], [a, b])
    counts.unpersist()
    # Counts of the columns before a column come off its running totals: a handful of known numbers.
    rows, before = [], [0, 0]
    for k, name in enumerate(cols):
        own = [sizes[k][f"{n}_{kind}"] if k in sizes else 0 for n in names for kind in ("values", "missing")]
        rows.append((k, name, *own, *before))
        before = [before[0] + own[0], before[1] + own[2]]
    known = first.sparkSession.createDataFrame(
        rows, f"column int, feature string, {a}_values long, {a}_missing long, {b}_values long, {b}_missing long, skip_a long, skip_b long")
    share = lambda n, skip: (F.col(f"{n}_total") - F.col(skip)) / F.nullif(F.col(f"{n}_values"), F.lit(0))
    gaps = (totals.join(F.broadcast(known), "column").groupBy("column")
            .agg(F.max(F.abs(share(a, "skip_a") - share(b, "skip_b"))).alias("distance")))
    return known.join(gaps, "column", "left").select(
        "feature", f"{a}_values", f"{b}_values", f"{a}_missing", f"{b}_missing", "distance")
