"""Fill gaps in per-unit sensor series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.columns import present


def fill_gaps(readings: DataFrame, cols: list[str], unit: str = "unit_id", cycle: str = "time_in_cycles") -> DataFrame:
    """One row per unit and cycle with complete ``cols``, and ``filled``, the names of those made up.

    Values are means over the cycle's distinct rows; null and NaN are missing. A missing value lies on the
    line between the unit's nearest cycles that have one, and before the first or after the last of them
    it is that one's. A column that a whole unit lacks stays null.

    Both neighbours come from running windows, one in each direction, so a long series is read through
    twice and never held.
    """
    rows = readings.dropDuplicates().groupBy(unit, cycle).agg(*[F.avg(present(F.col(c).cast("double"))).alias(c) for c in cols])
    before = Window.partitionBy(unit).orderBy(cycle).rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy(unit).orderBy(F.col(cycle).desc()).rowsBetween(Window.unboundedPreceding, 0)
    known = lambda c: F.when(F.col(c).isNotNull(), F.struct(F.col(cycle).alias("at"), F.col(c).alias("value")))
    near = rows.select("*", *[F.last(known(c), ignorenulls=True).over(w).alias(f"_{side}_{c}")
                              for side, w in (("before", before), ("after", after)) for c in cols])

    def value(c: str):
        a, b = F.col(f"_before_{c}"), F.col(f"_after_{c}")
        line = a["value"] + (b["value"] - a["value"]) * (F.col(cycle) - a["at"]) / (b["at"] - a["at"])
        return F.coalesce(F.col(c), line, a["value"], b["value"]).alias(c)

    filled = F.array_compact(F.array(*[F.when(F.col(c).isNull() & F.coalesce(f"_before_{c}", f"_after_{c}").isNotNull(), F.lit(c)) for c in cols]))
    return near.select(unit, cycle, *[value(c) for c in cols], filled.alias("filled"))
