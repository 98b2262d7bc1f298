"""Follow raw telemetry to the current state of every unit: readings, alerts and remaining life."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetspark.functions.parsing import parse_lines
from fleetspark.operators.alerts import alert_summary
from fleetspark.schemas import CONSTANT_COLUMNS, READING_SCHEMA, REDUCED_COLUMNS, REDUCED_SCHEMA
from fleetspark.streaming.joint import JointStores

STATE_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in ("unit_id", "readings", "alert_rows", "last_cycle", "rul")])
#: What the job stores: accepted readings, readings with their alerts, the reduced form that predictions are made from,
#: and the state of all units, one record each.
STORES = {
    "landed": ("csv", {"header": True, "maxRecordsPerFile": 1000}),
    "alerts": ("parquet", {}),
    "reduced": ("parquet", {}),
    "forecasts": ("json", {}),
}


def fleet_stores(spark: SparkSession, path: str) -> JointStores:
    return JointStores(spark, path, STORES)


def fleet_state(spark: SparkSession, path: str) -> DataFrame:
    """Newest committed state: per unit its readings, those that break a rule, its last cycle and predicted remaining life."""
    stores = fleet_stores(spark, path)
    commits = stores.commits()
    return stores.read("forecasts", STATE_SCHEMA, [commits[max(commits)]] if commits else [])


def landed_readings(spark: SparkSession, path: str) -> DataFrame:
    return fleet_stores(spark, path).read("landed", READING_SCHEMA)


def follow_fleet(messages: DataFrame, predict: Callable[[DataFrame], DataFrame], path: str, checkpoint: str, rules=None,
                 available_now: bool = False):
    """Take in a message stream batch by batch, into all stores at once.

    ``predict`` maps the reduced readings of some units to (unit_id, rul) at each one's last cycle.
    A prediction rests on a unit's whole series, so the units that a batch mentions are predicted
    anew from all their stored readings; the others keep their state. Late and repeated messages,
    the size of batches and restarts don't change the final state.
    """
    spark = messages.sparkSession
    stores = fleet_stores(spark, path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        commits = stores.commits()
        if batch_id in commits:
            return
        attempt = stores.attempt()
        readings = parse_lines(batch).persist()
        flagged = alert_summary(readings, rules)
        stores.write(attempt, "landed", readings)
        stores.write(attempt, "alerts", flagged.drop(*CONSTANT_COLUMNS))
        stores.write(attempt, "reduced", readings.select(*REDUCED_COLUMNS))

        news = flagged.groupBy("unit_id").agg(
            F.count("*").alias("readings"), F.count_if(F.size("alert_sensors") > 0).alias("alert_rows"),
            F.max("time_in_cycles").alias("last_cycle"))
        history = stores.read("reduced", REDUCED_SCHEMA, [*commits.values(), attempt]).join(news.select("unit_id"), "unit_id", "left_semi")
        before = stores.read("forecasts", STATE_SCHEMA, [commits[max(commits)]] if commits else [])
        counted = before.drop("rul").union(news).groupBy("unit_id").agg(
            F.sum("readings").alias("readings"), F.sum("alert_rows").alias("alert_rows"), F.max("last_cycle").alias("last_cycle"))
        kept = before.join(news, "unit_id", "left_anti").select("unit_id", "rul")
        stores.write(attempt, "forecasts", counted.join(kept.unionByName(predict(history).select("unit_id", "rul")), "unit_id", "left"))
        stores.commit(batch_id, attempt)
        readings.unpersist()

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()
