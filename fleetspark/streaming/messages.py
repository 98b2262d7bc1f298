"""Publishing raw telemetry lines as messages, and landing messages as CSV readings.

Any source with a ``value`` column works: a message broker's stream
(``format("kafka")`` with ``startingOffsets=earliest``) or, as here in
tests, a growing folder of message files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.functions.parsing import parse_lines, rejected_lines, trimmed


def publishable(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Each non-empty line trimmed of surrounding white space, as one unkeyed message."""
    t = trimmed(F.col(value_col).cast("string"))
    return lines.select(t.alias("value")).where(F.length("value") > 0)


def publish_readings(lines: DataFrame, sink_format: str, options: dict, path: str | None = None) -> None:
    """Write each message (value only, no key) to a message sink.

    ``sink_format`` "kafka" with options kafka.bootstrap.servers and topic
    publishes to a broker; a file format writes message files.
    """
    writer = publishable(lines).write.format(sink_format).options(**options)
    if sink_format == "kafka":
        writer.save()
    else:
        writer.mode("append").save(path)


def message_stream(spark: SparkSession, source_format: str, options: dict, path: str | None = None,
                   schema=None) -> DataFrame:
    """A message stream from the earliest offset (broker) or from a folder of message files."""
    reader = spark.readStream.format(source_format).options(**options)
    if source_format == "kafka":
        return reader.option("startingOffsets", "earliest").load().select(
            F.col("value").cast("string").alias("value"), F.col("partition").alias("msg_partition"),
            F.col("offset").alias("msg_offset"), F.col("timestamp").alias("msg_ts"))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def land_messages(stream: DataFrame, path: str, checkpoint: str, batch_size: int = 1000,
                  interval: str = "60 seconds", available_now: bool = False):
    """Parse messages and append them as headered CSV reading files.

    Files hold at most ``batch_size`` rows; each trigger (every ``interval``)
    cuts new files, and an available-now run flushes everything there is and
    stops. The file sink's log and the checkpoint make restarts exactly-once;
    landed files are never overwritten.
    """
    readings = parse_lines(stream)
    writer = (readings.writeStream.format("csv").option("header", True)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("maxRecordsPerFile", batch_size).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start(path)


def quarantine_messages(stream: DataFrame, path: str, checkpoint: str, available_now: bool = False):
    """Append rejected messages, with the reason, to a Parquet quarantine."""
    rejects = rejected_lines(stream, keep=["msg_partition", "msg_offset", "msg_ts"])
    writer = (rejects.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start(path)


def read_sensor_stream(spark: SparkSession, path: str) -> DataFrame:
    """New headered CSV reading files in a folder, against the 26-column schema (names matched ignoring case)."""
    from fleetspark.schemas import READING_SCHEMA
    return (spark.readStream.schema(READING_SCHEMA).option("header", True)
            .option("enforceSchema", True).csv(path))
