"""Fixed-size counter tables summed over all tasks of a scan."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Counters that travel together as one row.
SLICE = 4096
COUNTER_COLUMNS = "slice int, counts array<long>"


def counter_rows(counts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """One task's counters as rows of ``SLICE`` counters each."""
    flat = counts.astype(np.int64).ravel()
    offsets = np.arange(0, len(flat) + 1, SLICE, dtype=np.int32)
    return pa.array(np.arange(len(offsets) - 1), pa.int32()), pa.ListArray.from_arrays(offsets, pa.array(flat))


def summed_counters(rows: DataFrame, size: int) -> np.ndarray:
    """Add up the counter rows of all tasks; only ``size`` sums, a fixed number, reach the driver."""
    def add(table: pa.Table) -> pa.Table:
        counts = table["counts"].combine_chunks().flatten().to_numpy().reshape(-1, SLICE).sum(axis=0)
        return pa.table({"slice": table["slice"][:1].cast(pa.int32()),
                         "counts": pa.array([counts], pa.list_(pa.int64()))})

    total = np.zeros(size, np.int64)
    for row in rows.where(F.col("slice").isNotNull()).select("slice", "counts").groupBy("slice").applyInArrow(add, COUNTER_COLUMNS).collect():
        total[row["slice"] * SLICE : (row["slice"] + 1) * SLICE] = row["counts"]
    return total
