"""Load the operational tables from the CSV exports of the source system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetspark.schemas import OPERATIONAL_SCHEMAS

REPORT_SCHEMA = "table_name string, load_order int, column_name string, is_text boolean"


def read_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A headered CSV export in the given types; reading fails on a wrong header or a value that does not fit.

    An empty field is null, quoted or not; all other text stays as it is. Fields may hold
    line breaks, so one file is read by one task: large exports should come as several files.
    """
    return (spark.read.schema(schema).option("header", True).option("enforceSchema", False)
            .option("mode", "FAILFAST").option("multiLine", True).option("escape", '"').csv(path))


def load_export(spark: SparkSession, name: str, path: str, store: str) -> None:
    """Append one export to its table in the store; keys that the store already holds are an error.

    Keys may repeat within the export. A failed load adds no rows.
    """
    export = read_export(spark, path, OPERATIONAL_SCHEMAS[name])
    key, table = export.columns[0], f"{store.rstrip('/')}/{name}"
    export.limit(0).write.mode("append").parquet(table)
    stored = spark.read.schema(export.schema).parquet(table).select(key)
    if not export.join(stored, key, "left_semi").isEmpty():
        raise ValueError(f"{name}: the store already holds keys of {path}")
    export.write.mode("append").parquet(table)


def arrivals(table: DataFrame) -> DataFrame:
    """Per column: missing values, distinct values and characters, from one count per distinct value."""
    cells = table.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in table.columns])).alias("c"))
    return (cells.groupBy("c.column_name", "c.value").agg(F.count("*").alias("n")).groupBy("column_name")
            .agg(F.sum("n").alias("rows_loaded"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"),
                 F.count("value").alias("distinct_count"), F.sum(F.length("value") * F.col("n")).alias("text_length")))


def load_exports(spark: SparkSession, files: list[tuple[str, str]], store: str) -> DataFrame:
    """Load (table, path) pairs in order, stopping with an error at the first that fails.

    Returns one row per table and column with what arrived, so that a damaged export is noticed.
    """
    reports = []
    for order, (name, path) in enumerate(files, start=1):
        load_export(spark, name, path, store)
        table = spark.read.parquet(f"{store.rstrip('/')}/{name}")
        columns = spark.createDataFrame(
            [(name, order, f.name, isinstance(f.dataType, T.StringType)) for f in table.schema], REPORT_SCHEMA)
        reports.append(columns.join(arrivals(table), "column_name", "left"))
    report = reports[0]
    for other in reports[1:]:
        report = report.unionByName(other)
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    return report.select("table_name", "load_order", "column_name", *[count(c).alias(c) for c in ("rows_loaded", "null_count", "distinct_count")],
                         F.when(F.col("is_text"), count("text_length")).alias("text_length"))
