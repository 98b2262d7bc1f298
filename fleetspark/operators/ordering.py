"""Global order: positions across the whole table, top-n slices, every n-th row.

A window without a partition would pull every row into one task. Instead the
rows are range-partitioned and sorted by Spark, each partition counts its rows,
and a position is the partition's offset (running total of the counts of the
partitions before it, one number per partition) plus the row's index inside
the partition. The numbered sort is checkpointed so both reads see the same
layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.session import cut_lineage

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def sort_columns(df: DataFrame, first: list[str]) -> list[Column]:
    """Ascending order on ``first`` then every other column, nulls first, NaN last."""
    rest = [c for c in df.columns if c not in first]
    return [F.col(c).asc_nulls_first() for c in first + rest]


def global_positions(df: DataFrame, order: list[Column], name: str = "position") -> tuple[DataFrame, int]:
    """(``df`` with a 0-based position in the given total order, total row count).

    The numbered sort is checkpointed; each partition's row count (one number
    per partition) is read back and turned into offsets, which are joined on
    the partition id as a small broadcast table.
    """
    spark = df.sparkSession
    cols = df.columns
    tagged = df.orderBy(*order).select(
        *cols, F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    tagged = cut_lineage(tagged)
    counts = sorted((r["_pid"], r["_n"]) for r in tagged.groupBy("_pid").agg(F.count("*").alias("_n")).collect())
    offsets, running = [], 0
    for pid, n in counts:
        offsets.append((pid, running))
        running += n
    table = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _off bigint")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _INDEX_BITS)
    positioned = tagged.join(F.broadcast(table), "_pid").select(*cols, (F.col("_off") + local).alias(name))
    return positioned, running


def with_global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 0-based position in the given total order, computed without a single-task window."""
    return global_positions(df, order, name)[0]


def ordered_slice(df: DataFrame, order: list[Column], n: int, offset: int = 0,
                  name: str = "position") -> DataFrame:
    """Rows at positions offset .. offset+n-1 of the order (a top-n, never a full sort)."""
    head = df.orderBy(*order).limit(offset + n)
    numbered = head.withColumn(name, (F.row_number().over(Window.orderBy(*order)) - 1).cast("long"))
    return numbered.where(F.col(name) >= offset)


def every_nth(df: DataFrame, order: list[Column], step: int, limit: int | None = None,
              name: str = "position", key: list[str] | None = None) -> DataFrame:
    """Rows at positions 0, step, 2*step, ... of the global order (first ``limit`` of them).

    If the order starts with the columns ``key``, ascending with nulls first, the number of rows
    of each key tells which keys hold a wanted position, and only their rows are sorted in full.
    """
    if limit is not None:
        head = ordered_slice(df, order, (limit - 1) * step + 1, 0, name)
        return head.where(F.col(name) % step == 0)
    if not key:
        return with_global_position(df, order, name).where(F.col(name) % step == 0)
    counts = running_totals(df.groupBy(*key).agg(F.count("*").alias("_rows")),
                            [F.col(c).asc_nulls_first() for c in key], ["_rows"])
    start = F.col("_rows_total") - F.col("_rows")
    next_wanted = F.ceil(start / step) * step
    held = counts.where(next_wanted < F.col("_rows_total")).select(
        *[F.col(c).alias(f"_key{i}") for i, c in enumerate(key)], start.alias("_start"))
    same = [F.col(c).eqNullSafe(F.col(f"_key{i}")) for i, c in enumerate(key)]
    rows = with_global_position(df.join(held, same).select(*df.columns, "_start"), order, "_place")
    firsts = rows.groupBy("_start").agg(F.min("_place").alias("_first"))
    position = F.col("_start") + F.col("_place") - F.col("_first")
    return rows.join(firsts, "_start").select(*df.columns, position.alias(name)).where(F.col(name) % step == 0)


def running_totals(df: DataFrame, order: list[Column], sums: list[str]) -> DataFrame:
    """Add ``<column>_total`` for each of ``sums``, columns of whole numbers: the running sum in the given total order.

    Partitions of the sorted table add up their own rows; the sums of the partitions before
    them, one row per partition, are added from a small broadcast table.
    """
    cols = df.columns
    tagged = cut_lineage(df.orderBy(*order).select(*cols, F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")))
    rows = tagged.groupBy("_pid").agg(*[F.sum(c).alias(c) for c in sums]).orderBy("_pid").collect()
    offsets, before = [], [0] * len(sums)
    for row in rows:
        offsets.append((row["_pid"], *before))
        before = [b + (row[c] or 0) for b, c in zip(before, sums)]
    table = df.sparkSession.createDataFrame(offsets, ", ".join(["_pid int", *[f"_before{k} long" for k in range(len(sums))]]))
    within = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    own = tagged.select(*cols, "_pid", *[F.sum(c).over(within).alias(f"_own{k}") for k, c in enumerate(sums)])
    return own.join(F.broadcast(table), "_pid").select(*cols, *[(F.col(f"_own{k}") + F.col(f"_before{k}")).alias(f"{c}_total") for k, c in enumerate(sums)])
