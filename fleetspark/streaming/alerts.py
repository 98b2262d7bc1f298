"""Streaming rule checks: per-reading alerts and running violation counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.parsing import parse_lines
from fleetspark.operators.alerts import alert_summary, sensor_alerts
from fleetspark.schemas import CONSTANT_COLUMNS
from fleetspark.streaming.versioned import VersionedTable


def stream_alerts(readings: DataFrame, path: str, checkpoint: str, rules=None, tolerance: float = 0.0,
                  available_now: bool = False):
    """Flag violations per reading (before the rule columns are dropped) and append Parquet."""
    flagged = alert_summary(readings, rules, tolerance).drop(*CONSTANT_COLUMNS)
    writer = (flagged.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start(path)


def running_alert_counts(messages: DataFrame, rules=None) -> DataFrame:
    """Violations per (unit, sensor) over a message stream (a stateful streaming aggregate)."""
    parsed = parse_lines(messages)
    return (sensor_alerts(parsed, ["unit_id", "time_in_cycles"], rules)
            .groupBy("unit_id", "sensor").agg(F.count("*").alias("alert_count")))


def stream_alert_counts(messages: DataFrame, table_path: str, checkpoint: str, rules=None,
                        available_now: bool = False):
    """Keep the counts in the checkpointed state store; publish each batch's full snapshot as a version."""
    counts = running_alert_counts(messages, rules)
    table = VersionedTable(messages.sparkSession, table_path)

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.commit(batch_id, batch)

    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()
