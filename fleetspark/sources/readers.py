"""Readers for the raw formats the fleet systems export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.functions.columns import lower_columns
from fleetspark.functions.parsing import parse_lines, trimmed


def read_sensor_text(spark: SparkSession, path: str) -> DataFrame:
    """Headerless, space-separated readings: 26 named columns, extra fields dropped.

    Parsed with the same expressions as the telemetry messages, so trailing
    blanks, ``nan`` and junk fields behave identically in batch and stream.
    """
    return parse_lines(spark.read.text(path))


def read_truth(spark: SparkSession, path: str, unit_col: str = "unit_id") -> DataFrame:
    """One remaining-life value per line; line i (from 1) belongs to unit i.

    The file is a short vector (one line per unit), read whole so the line
    position is exact; the result is keyed, not positional, from here on.
    """
    text = spark.read.text(path, wholetext=True)
    lines = text.select(F.posexplode(F.split(F.col("value"), r"\r?\n")).alias("pos", "line"))
    return (lines.where(F.length(trimmed(F.col("line"))) > 0)
            .select((F.col("pos") + 1).cast("long").alias(unit_col),
                    trimmed(F.col("line")).try_cast("long").alias("rul")))


def read_csv_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Headered CSV with quoting; a declared schema, or inference when none is given."""
    reader = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if schema:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return lower_columns(reader.csv(path))


def read_catalog_table(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """A catalogued table or view, by name."""
    return lower_columns(spark.table(f"{database}.{name}" if database else name))


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, properties: dict | None = None,
              partition: tuple[str, int, int, int] | None = None) -> DataFrame:
    """A database table, or a query when the text starts with SELECT.

    ``partition`` = (column, lower, upper, parts) reads in parallel ranges.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if table_or_query.lstrip().lower().startswith("select"):
        reader = reader.option("query", table_or_query)
    else:
        reader = reader.option("dbtable", table_or_query)
        if partition:
            column, lower, upper, parts = partition
            reader = (reader.option("partitionColumn", column).option("lowerBound", lower)
                      .option("upperBound", upper).option("numPartitions", parts))
    return lower_columns(reader.load())
