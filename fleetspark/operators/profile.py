"""Column profiles: missing and distinct counts, summaries, histograms, box plots, correlation.

Per-column statistics are computed as one wide aggregate over the table (one
scan, partial aggregation per task, a one-row result) and only then reshaped
into one row per column, so the data is never exploded column by column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.columns import missing_expr, present


def _stack(one_row: DataFrame, names: list[str], fields: list[str], key: str = "column_name") -> DataFrame:
    """Turn a one-row frame with columns ``<i>__<field>`` into one row per name."""
    structs = [F.struct(F.lit(n).alias(key), *[F.col(f"{i}__{f}").alias(f) for f in fields])
               for i, n in enumerate(names)]
    return one_row.select(F.inline(F.array(*structs)))


def _num(df: DataFrame, c: str):
    """The column as a double with NaN turned into null (missing)."""
    return present(F.col(c).cast("double"))


def null_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Missing (null or NaN) values per column, in column order, zeros included."""
    cols = cols or df.columns
    agg = df.agg(*[F.count_if(missing_expr(df, c)).alias(f"{i}__missing_count") for i, c in enumerate(cols)])
    return _stack(agg, cols, ["missing_count"])


def describe_columns(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles, max per column.

    Moments are one wide aggregate; quartiles come from ``quantiles``, which
    never gathers a column's values in one task.
    """
    from fleetspark.operators.quantiles import exact_quantiles
    cols = cols or df.columns
    exprs = []
    for i, c in enumerate(cols):
        x = _num(df, c)
        exprs += [F.count(x).alias(f"{i}__count"), F.avg(x).alias(f"{i}__mean"),
                  F.stddev_samp(x).alias(f"{i}__std"), F.min(x).alias(f"{i}__min"), F.max(x).alias(f"{i}__max")]
    agg = df.agg(*exprs)
    q = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    agg = agg.select("*", *[F.lit(q[(c, p)]).cast("double").alias(f"{i}__{name}")
                            for i, c in enumerate(cols) for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))])
    return _stack(agg, cols, ["count", "mean", "std", "min", "q25", "q50", "q75", "max"])


def _long_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value) rows of the non-missing values, as doubles."""
    wide = df.select(*[_num(df, c).alias(c) for c in cols])
    return wide.unpivot([], cols, "column_name", "value").where(F.col("value").isNotNull())


def distinct_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Distinct non-missing values per column (numeric equality) and a constant flag.

    The (column, value) pairs are de-duplicated with map-side partial
    aggregation before the shuffle, so data moved is bounded by distinct values.
    """
    cols = cols or df.columns
    counted = (_long_values(df, cols).distinct().groupBy("column_name")
               .agg(F.count("*").alias("distinct_count")))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (names.join(counted, "column_name", "left")
            .select("column_name", F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"))
            .withColumn("is_constant", F.col("distinct_count") == 1))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of a column and their frequencies."""
    return df.groupBy(col).agg(F.count("*").alias("count"))


def approx_quartiles(df: DataFrame, cols: list[str], accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per column in one pass (rank error about 1/accuracy)."""
    exprs = []
    for i, c in enumerate(cols):
        x = _num(df, c)
        exprs += [F.count(x).alias(f"{i}__n"),
                  F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"{i}__q")]
    agg = df.agg(*exprs)
    agg = agg.select("*", *[F.col(f"{i}__q")[j].alias(f"{i}__{name}") for i in range(len(cols))
                            for j, name in enumerate(("q25", "q50", "q75"))])
    return _stack(agg, cols, ["n", "q25", "q50", "q75"], key="sensor")


def histogram(df: DataFrame, cols: list[str], bins: int = 10) -> DataFrame:
    """Equal-width bin counts between each column's min and max, empty bins kept.

    The maximum falls in the last bin. A constant column puts every value in
    the middle bin, with bins spanning lo - 0.5 to hi + 0.5.
    """
    bounds = df.agg(*[e for i, c in enumerate(cols)
                      for e in (F.min(_num(df, c)).alias(f"{i}__lo"), F.max(_num(df, c)).alias(f"{i}__hi"))])
    ranges = _stack(bounds, cols, ["lo", "hi"], key="sensor")
    ranges = ranges.select(
        "sensor",
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"))
    # One row per column: a table whose size is fixed by the column list.
    values = _long_values(df, cols).withColumnRenamed("column_name", "sensor")
    binned = values.join(F.broadcast(ranges), "sensor").select(
        "sensor", F.least(F.floor((F.col("value") - F.col("lo")) * bins / (F.col("hi") - F.col("lo"))),
                          F.lit(bins - 1)).cast("int").alias("bin"))
    counts = binned.groupBy("sensor", "bin").agg(F.count("*").alias("count"))
    grid = ranges.select("sensor", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / bins
    return (grid.join(counts, ["sensor", "bin"], "left")
            .select("sensor", "bin", (F.col("lo") + F.col("bin") * width).alias("lower"),
                    (F.col("lo") + (F.col("bin") + 1) * width).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def boxplot_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """Quartiles, whiskers at the last values within 1.5 IQR, and the outlier count.

    Exact quartiles come from ``quantiles`` (three numbers per column reach the
    driver); a second pass finds the whiskers and counts outliers against the fences.
    """
    from fleetspark.operators.quantiles import exact_quantiles
    quart = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    exprs = []
    stats = {}
    for i, c in enumerate(cols):
        q = None if quart[(c, 0.25)] is None else [quart[(c, 0.25)], quart[(c, 0.5)], quart[(c, 0.75)]]
        x = _num(df, c)
        if q is None:
            stats[c] = (None, None, None)
            exprs += [F.lit(None).cast("double").alias(f"{i}__lower_whisker"),
                      F.lit(None).cast("double").alias(f"{i}__upper_whisker"),
                      F.lit(0).cast("long").alias(f"{i}__outliers")]
            continue
        q1, med, q3 = q
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        stats[c] = (q1, med, q3)
        exprs += [F.min(F.when(x >= F.lit(lo), x)).alias(f"{i}__lower_whisker"),
                  F.max(F.when(x <= F.lit(hi), x)).alias(f"{i}__upper_whisker"),
                  F.count_if((x < F.lit(lo)) | (x > F.lit(hi))).alias(f"{i}__outliers")]
    agg = df.agg(*exprs)
    extra = []
    for i, c in enumerate(cols):
        q1, med, q3 = stats[c]
        extra += [F.lit(q1).cast("double").alias(f"{i}__q1"), F.lit(med).cast("double").alias(f"{i}__median"),
                  F.lit(q3).cast("double").alias(f"{i}__q3"),
                  F.lit(None if q1 is None else q3 - q1).cast("double").alias(f"{i}__iqr")]
    agg = agg.select("*", *extra)
    return _stack(agg, cols, ["q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers"],
                  key="sensor")


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r for every ordered pair on pairwise-complete rows.

    Two passes: column means, then per-task sums of centred values and their
    products per pair, restricted to rows where both are present (see
    ``moments``). Centring keeps the sums well conditioned for near-constant
    sensors. r is null when either side is constant on those rows or fewer
    than two rows remain.
    """
    from fleetspark.operators.moments import column_means, pairwise_moments
    k = len(cols)
    m = pairwise_moments(df, cols, column_means(df, cols))
    out = []
    for i in range(k):
        for j in range(k):
            n = m["n"][i, j]
            r = None
            if n >= 2:
                sa, sb = m["sa"][i, j], m["sa"][j, i]
                vaa = m["saa"][i, j] - sa * sa / n
                vbb = m["saa"][j, i] - sb * sb / n
                vab = m["sab"][i, j] - sa * sb / n
                scale_a, scale_b = max(m["saa"][i, j], 1e-300), max(m["saa"][j, i], 1e-300)
                if vaa > 1e-12 * scale_a and vbb > 1e-12 * scale_b:
                    r = 1.0 if i == j else float(max(-1.0, min(1.0, vab / (vaa ** 0.5 * vbb ** 0.5))))
            out.append((cols[i], cols[j], r))
    return df.sparkSession.createDataFrame(out, "col_a string, col_b string, r double")


def correlated_pairs(df: DataFrame, cols: list[str], threshold: float = 0.85) -> DataFrame:
    """Unordered pairs (earlier column first) with |r| strictly above the threshold."""
    order = {c: i for i, c in enumerate(cols)}
    matrix = correlation_matrix(df, cols)
    pos_a = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(order[c]))])
    return (matrix.where((pos_a[F.col("col_a")] < pos_a[F.col("col_b")]) & (F.abs("r") > threshold))
            .select("col_a", "col_b", "r"))


def compare_profiles(frames: dict[str, DataFrame], metric: str = "both") -> DataFrame:
    """Missing and distinct counts of several frames side by side, per column name.

    ``frames`` maps a side name (for example 'train', 'test') to a frame.
    A column absent from one side has nulls there.
    """
    result = None
    for side, frame in frames.items():
        prof = null_counts(frame).withColumnRenamed("missing_count", f"{side}_missing").join(
            distinct_counts(frame).drop("is_constant").withColumnRenamed("distinct_count", f"{side}_distinct"),
            "column_name")
        result = prof if result is None else result.join(prof, "column_name", "full_outer")
    return result


def unit_life_summary(df: DataFrame, unit: str = "unit_id", cycle: str = "time_in_cycles") -> DataFrame:
    """Per unit: first and last cycle, rows, distinct cycles, missing cycles and repeated keys."""
    per_key = df.groupBy(unit, cycle).agg(F.count("*").alias("_rows"))
    return (per_key.groupBy(unit).agg(
        F.min(cycle).alias("first_cycle"), F.max(cycle).alias("last_cycle"),
        F.sum("_rows").cast("long").alias("n_rows"), F.count(cycle).alias("n_cycles"),
        F.count_if(F.col("_rows") > 1).alias("repeated_keys"))
        .withColumn("missing_cycles", F.col("last_cycle") - F.col("first_cycle") + 1 - F.col("n_cycles"))
        .select(unit, "first_cycle", "last_cycle", "n_rows", "n_cycles", "missing_cycles", "repeated_keys"))


def row_count(df: DataFrame, name: str = "total_count") -> DataFrame:
    """Total rows of a table, as a one-row frame."""
    return df.agg(F.count("*").alias(name))
