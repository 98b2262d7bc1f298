"""Remaining-useful-life labels and per-cycle series.

Per-unit maxima are computed with a grouped aggregate (partial aggregation on
the map side) and joined back, instead of a window partitioned by unit: a
long-running unit may hold a large share of all rows, and a window would put
all of them in one task. Adaptive execution splits the hot unit's join
partition, or broadcasts the per-unit table when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.schemas import READING_COLUMNS
from fleetspark.session import cut_lineage

SHARED_UNITS = 1_000_000  # 16 MB


def unit_last_cycle(df: DataFrame, unit: str = "unit_id", cycle: str = "time_in_cycles",
                    name: str = "last_cycle") -> DataFrame:
    return df.groupBy(unit).agg(F.max(cycle).alias(name))


def shared_last_cycles(df: DataFrame) -> DataFrame:
    """Each unit's last cycle, computed once; up to ``SHARED_UNITS`` units go to every task, so that readings joined with them stay where they are."""
    last = cut_lineage(unit_last_cycle(df))
    return F.broadcast(last) if last.count() <= SHARED_UNITS else last


def rul_labels(df: DataFrame, unit: str = "unit_id", cycle: str = "time_in_cycles",
               label: str = "rul", last: DataFrame | None = None) -> DataFrame:
    """Run-to-failure labels: the unit's last cycle minus the reading's cycle.

    ``last`` can name the units' last cycles (unit, last_cycle), so that ``df`` is not computed twice.
    """
    last = unit_last_cycle(df, unit, cycle, "_last_cycle") if last is None else last.withColumnRenamed("last_cycle", "_last_cycle")
    return (df.join(last, unit, "inner")
            .withColumn(label, (F.col("_last_cycle") - F.col(cycle)).cast("long"))
            .drop("_last_cycle"))


def rul_from_truth(df: DataFrame, truth: DataFrame, unit: str = "unit_id",
                   cycle: str = "time_in_cycles", truth_col: str = "rul",
                   label: str = "rul", last: DataFrame | None = None) -> DataFrame:
    """In-service labels: last observed cycle + true remaining life - cycle.

    Truth is joined by unit key; a unit without truth gets a null label. ``last`` as in ``rul_labels``.
    """
    last = unit_last_cycle(df, unit, cycle, "_last_cycle") if last is None else last.withColumnRenamed("last_cycle", "_last_cycle")
    per_unit = last.join(truth.select(unit, F.col(truth_col).alias("_truth")), unit, "left")
    return (df.join(per_unit, unit, "inner")
            .withColumn(label, (F.col("_last_cycle") + F.col("_truth") - F.col(cycle)).cast("long"))
            .drop("_last_cycle", "_truth"))


def clip_rul(df: DataFrame, upper: int = 150, label: str = "rul", out: str | None = None) -> DataFrame:
    """Cap the label at ``upper``; a null label stays null (``least`` would not)."""
    c = F.col(label)
    return df.withColumn(out or label, F.when(c > upper, F.lit(upper).cast(df.schema[label].dataType))
                         .otherwise(c))


def per_cycle_rows(df: DataFrame, value_cols: list[str], unit: str = "unit_id",
                   cycle: str = "time_in_cycles") -> DataFrame:
    """One row per unit and distinct cycle, each value the mean over the cycle's distinct rows.

    Exact repeats count once; nulls are ignored and a NaN makes the mean NaN.
    Both steps aggregate partially before shuffling, so a mass of copies of
    one row never reaches a single task.
    """
    distinct_cols = [c for c in df.columns if c in set(READING_COLUMNS) | {unit, cycle} | set(value_cols)]
    distinct_rows = df.select(*distinct_cols).dropDuplicates()
    return (distinct_rows.groupBy(unit, cycle)
            .agg(*[F.avg(c).alias(c) for c in value_cols]))


def drop_constant_sensors(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Drop the nominally constant columns that are present (26 reading columns become 18)."""
    from fleetspark.schemas import CONSTANT_COLUMNS
    drop = [c for c in (cols or CONSTANT_COLUMNS) if c in df.columns]
    return df.drop(*drop)
