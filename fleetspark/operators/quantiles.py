"""Exact interpolated quantiles of many columns without gathering a column in one task.

Approximate quantiles give a narrow bracket around each wanted value. One pass counts the
values below each bracket, and only those inside are counted by value and range-sorted; running
totals over the sorted partitions give every value its range of ranks. The wanted ranks
(floor and ceiling of p * (count - 1) for each column and probability) are a handful of numbers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.columns import present
from fleetspark.session import cut_lineage

ACCURACY = 1000
MARGIN = 0.003  # of all ranks, to either side


def _brackets(df: DataFrame, cols: list[str], probs: list[float]) -> tuple[list[int], dict]:
    """Each column's number of values, and per (column, p) two values that the wanted ranks lie between.

    An approximate quantile is off by at most ``n / ACCURACY`` ranks, so values ``MARGIN`` to
    either side enclose the exact one. Near the ends, the least or greatest value does.
    """
    sides = [min(1.0, max(0.0, p + side)) for p in probs for side in (-MARGIN, MARGIN)]
    row = df.agg(*[F.count(x) for x in _numbers(df, cols)],
                 *[F.percentile_approx(x, sides, ACCURACY) for x in _numbers(df, cols)],
                 *[F.array(F.min(x), F.max(x)) for x in _numbers(df, cols)]).first()
    sizes, found, ends = row[:len(cols)], row[len(cols):2 * len(cols)], row[2 * len(cols):]
    brackets = {}
    for i, n in enumerate(sizes):
        for j, p in enumerate(probs if n else []):
            few = n * (MARGIN - 1 / ACCURACY) < 2  # ranks are whole numbers, so few values need room
            low = ends[i][0] if few or p <= 2 * MARGIN else found[i][2 * j]
            high = ends[i][1] if few or p >= 1 - 2 * MARGIN else found[i][2 * j + 1]
            brackets[i, p] = (low, high)
    return list(sizes), brackets


def _numbers(df: DataFrame, cols: list[str]) -> list[Column]:
    return [present(F.col(c).cast("double")) for c in cols]


def _rank_ranges(counts: DataFrame) -> DataFrame:
    """Adds ``first`` and ``last``: the 0-based ranks a value occupies within its column."""
    tagged = counts.orderBy("col", "value").select(
        "col", "value", "cnt", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    tagged = cut_lineage(tagged)
    running = tagged.withColumn("_run", F.sum("cnt").over(
        Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # Partition totals: one row per partition, a bounded table.
    totals = tagged.groupBy("_pid").agg(F.sum("cnt").alias("_tot"))
    offsets = totals.select("_pid", (F.sum("_tot").over(Window.orderBy("_pid")) - F.col("_tot")).alias("_off"))
    cumulative = running.join(F.broadcast(offsets), "_pid").withColumn("_end", F.col("_off") + F.col("_run"))
    # Rank of the first value of each column: one row per column.
    starts = cumulative.groupBy("col").agg(F.min(F.col("_end") - F.col("cnt")).alias("_start"))
    return (cumulative.join(F.broadcast(starts), "col")
            .select("col", "value", (F.col("_end") - F.col("cnt") - F.col("_start")).alias("first"),
                    (F.col("_end") - 1 - F.col("_start")).alias("last")))


def exact_quantiles(df: DataFrame, cols: list[str], probs: list[float]) -> dict:
    """{(column, p): value} by linear interpolation at rank p * (count - 1); None for empty columns."""
    sizes, brackets = _brackets(df, cols, probs)
    if not brackets:
        return {(c, p): None for c in cols for p in probs}
    numbers = _numbers(df, cols)
    spans = list(brackets)
    below = df.agg(*[F.count_if(numbers[i] < F.lit(brackets[i, p][0])) for i, p in spans]).first()
    wanted, targets = {}, []
    for span, ((i, p), before) in enumerate(zip(spans, below)):
        h = p * (sizes[i] - 1)
        wanted[i, p] = (math.floor(h), math.ceil(h), h - math.floor(h))
        targets += [(span, rank - before) for rank in sorted({math.floor(h), math.ceil(h)})]
    inside = F.array_compact(F.array(*[
        F.when(numbers[i].between(*map(F.lit, brackets[i, p])), F.struct(F.lit(span).alias("col"), numbers[i].alias("value")))
        for span, (i, p) in enumerate(spans)]))
    counts = df.select(F.inline(inside)).groupBy("col", "value").agg(F.count("*").alias("cnt"))
    ranks = df.sparkSession.createDataFrame(targets, "col int, rank long")
    hits = _rank_ranges(counts).join(F.broadcast(ranks), "col").where(F.col("rank").between(F.col("first"), F.col("last")))
    found = {}
    for row in hits.collect():
        i, p = spans[row["col"]]
        found[i, row["rank"] + below[row["col"]]] = row["value"]
    return _interpolate(cols, probs, wanted, found)


def _interpolate(cols, probs, wanted, found) -> dict:
    out = {}
    for i, c in enumerate(cols):
        for p in probs:
            if (i, p) not in wanted:
                out[(c, p)] = None
                continue
            lo, hi, frac = wanted[(i, p)]
            a, b = found[(i, lo)], found[(i, hi)]
            out[(c, p)] = a + frac * (b - a) if frac else a
    return out
