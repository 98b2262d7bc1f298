"""Named queries for message landing, streaming jobs and staged-file ingest.

Streams read the message log and the change log as growing folders of
files (a broker source plugs in the same way) and run until all available
input is processed; each query then returns what its sink holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fleetspark.operators import models
from fleetspark.plans import modeling
from fleetspark.schemas import READING_SCHEMA, REDUCED_SCHEMA
from fleetspark.session import new_workdir
from fleetspark.sources import ingest
from fleetspark.sources.tables import load, table_files
from fleetspark.streaming import alerts as stream_alerting
from fleetspark.streaming.fleet import fleet_state, follow_fleet
from fleetspark.streaming.latest import stream_latest_per_unit as run_latest
from fleetspark.streaming.merge import read_target, stream_merge
from fleetspark.streaming.messages import land_messages as run_landing
from fleetspark.streaming.messages import message_stream, publishable, read_sensor_stream
from fleetspark.streaming.versioned import VersionedTable

LANDING_TABLE = "landing"


def table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table's files under ``data_dir`` read as a file stream."""
    schema = load(spark, data_dir, name).schema
    folder, files = table_files(spark, data_dir, name)
    return message_stream(spark, "parquet", {"pathGlobFilter": files}, folder, schema)


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each non-empty trimmed line as an unkeyed message to a message-file sink."""
    out = new_workdir(spark, "messages")
    publishable(load(spark, data_dir, "reading_lines")).write.mode("append").parquet(out)
    return spark.read.parquet(out)


def landed_readings(spark: SparkSession, data_dir: str, work: str) -> str:
    """Land the message log as headered CSV reading files; returns the landing folder."""
    path = f"{work}/landed"
    _await(run_landing(table_stream(spark, data_dir, "reading_lines"), path, f"{work}/landing_checkpoint",
                       available_now=True))
    return path


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(READING_SCHEMA).option("header", True).csv(path)


def land_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_workdir(spark, "land_messages")
    return read_landed(spark, landed_readings(spark, data_dir, work))


def stream_sensor_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed readings streamed through the rule checks into checkpointed Parquet."""
    work = new_workdir(spark, "stream_alerts")
    landed = landed_readings(spark, data_dir, work)
    stream = read_sensor_stream(spark, landed)
    _await(stream_alerting.stream_alerts(stream, f"{work}/alerts", f"{work}/alerts_checkpoint", available_now=True))
    return spark.read.parquet(f"{work}/alerts")


def stream_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_workdir(spark, "alert_counts")
    _await(stream_alerting.stream_alert_counts(table_stream(spark, data_dir, "reading_lines"), f"{work}/counts",
                                               f"{work}/checkpoint", available_now=True))
    table = VersionedTable(spark, f"{work}/counts")
    if table.latest_version() is None:
        return spark.createDataFrame([], "unit_id bigint, sensor string, alert_count bigint")
    return table.read()


def stream_latest_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_workdir(spark, "latest_per_unit")
    _await(run_latest(table_stream(spark, data_dir, "reading_lines"), f"{work}/latest", f"{work}/checkpoint",
                      available_now=True))
    return VersionedTable(spark, f"{work}/latest", READING_SCHEMA).read()


def stream_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_workdir(spark, "stream_merge")
    _await(stream_merge(table_stream(spark, data_dir, "reading_changes"), f"{work}/state", f"{work}/changes",
                        f"{work}/checkpoint", available_now=True))
    return read_target(spark, f"{work}/state")


def live_fleet_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow the message log to each unit's state: readings, alerts, and remaining life by the stored model."""
    work = new_workdir(spark, "live_fleet")
    modeling.train_and_save(spark, data_dir, f"{work}/model")
    model = models.load_model(f"{work}/model")
    _await(follow_fleet(table_stream(spark, data_dir, "reading_lines"), lambda readings: modeling.newest_rul(readings, model),
                        f"{work}/stores", f"{work}/checkpoint", available_now=True))
    return fleet_state(spark, f"{work}/stores")


def _copy(spark, data_dir, work):
    return ingest.copy_into(spark, *table_files(spark, data_dir, "sensor_readings"), REDUCED_SCHEMA, f"{work}/landing",
                            f"{work}/ledger", LANDING_TABLE)


def copy_into_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the staged reading files twice; the second run finds nothing new."""
    work = new_workdir(spark, "copy_into")
    _copy(spark, data_dir, work)
    _copy(spark, data_dir, work)
    return ingest.read_landing(spark, f"{work}/landing", f"{work}/ledger", REDUCED_SCHEMA)


def auto_ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_workdir(spark, "auto_ingest")
    _await(ingest.auto_ingest(spark, *table_files(spark, data_dir, "sensor_readings"), REDUCED_SCHEMA,
                              f"{work}/landing", f"{work}/ledger", LANDING_TABLE, f"{work}/checkpoint",
                              available_now=True))
    return ingest.read_landing(spark, f"{work}/landing", f"{work}/ledger", REDUCED_SCHEMA)


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads of the landing table recorded in the last 24 hours."""
    work = new_workdir(spark, "load_history")
    _copy(spark, data_dir, work)
    ledger = ingest.read_ledger(spark, f"{work}/ledger")
    return ingest.load_history(ledger, LANDING_TABLE, 24, dt.datetime.now())
