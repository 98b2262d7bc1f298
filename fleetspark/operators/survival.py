"""How long engines last, from failed units and from those still in service."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def unit_lives(failed: DataFrame, running: DataFrame, unit: str = "unit_id", cycle: str = "time_in_cycles") -> DataFrame:
    """(unit, life, failed): the last cycle of every unit; one that occurs in both tables has failed."""
    ends = failed.select(unit, cycle, F.lit(True).alias("failed")).union(running.select(unit, cycle, F.lit(False)))
    last = ends.groupBy(unit).agg(F.max(F.when(F.col("failed"), F.col(cycle))).alias("failure"), F.max(cycle).alias("seen"))
    return last.select(unit, F.coalesce("failure", "seen").alias("life"), F.col("failure").isNotNull().alias("failed"))


def survival_curve(lives: DataFrame, cycle: str = "time_in_cycles") -> DataFrame:
    """Kaplan-Meier estimate: per cycle with failures, units at risk, failures and the share that survives past it.

    Lives are counted first, so the running totals go over one row per distinct life length, not per unit.
    """
    counts = lives.groupBy(F.col("life").alias(cycle)).agg(F.count("*").alias("ended"), F.count_if("failed").alias("failures"))
    later = Window.orderBy(F.col(cycle).desc()).rowsBetween(Window.unboundedPreceding, 0)
    so_far = Window.orderBy(cycle).rowsBetween(Window.unboundedPreceding, 0)
    at_risk = counts.withColumn("at_risk", F.sum("ended").over(later)).where("failures > 0")
    return at_risk.select(cycle, "at_risk", "failures", F.product(1 - F.col("failures") / F.col("at_risk")).over(so_far).alias("survival"))
