"""Keep each streamed unit's newest reading current.

Each micro-batch recomputes only the units it touches: their stored newest
rows plus the batch's rows, reduced to the rows at each unit's greatest cycle
(identical rows once). The table is versioned per batch id, so a restart or
a replayed batch neither loses nor duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.parsing import parse_lines
from fleetspark.schemas import READING_SCHEMA
from fleetspark.streaming.versioned import VersionedTable


def newest_rows(df: DataFrame, unit: str = "unit_id", cycle: str = "time_in_cycles") -> DataFrame:
    """Distinct rows at each unit's greatest cycle (joined on both keys: no hot-unit task)."""
    last = df.groupBy(unit).agg(F.max(cycle).alias(cycle))
    return df.join(last, [unit, cycle], "inner").dropDuplicates()


def stream_latest_per_unit(messages: DataFrame, table_path: str, checkpoint: str, available_now: bool = False):
    spark = messages.sparkSession
    readings = parse_lines(messages)
    table = VersionedTable(spark, table_path, READING_SCHEMA)
    columns = [f.name for f in READING_SCHEMA.fields]

    def apply(batch: DataFrame, batch_id: int) -> None:
        if table.is_committed(batch_id):
            return
        current = table.read()
        touched = batch.select("unit_id").distinct()
        kept = current.join(touched, "unit_id", "left_anti")
        candidates = current.join(touched, "unit_id", "left_semi").unionByName(batch.select(*columns))
        table.commit(batch_id, kept.unionByName(newest_rows(candidates).select(*columns)))

    writer = readings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()
