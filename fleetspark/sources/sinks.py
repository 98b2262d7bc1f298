"""Writers: Parquet, headered CSV, JSON records, JDBC and catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str) -> str:
    """Replace a Parquet folder."""
    df.write.mode("overwrite").parquet(path)
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """Replace a headered CSV export. An empty result still gets its header.

    Spark writes the header in every part file, including the empty part of
    an empty result, so a reader always finds the column names.
    """
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path


def read_csv_export(spark, path: str, schema) -> "DataFrame":
    """Read back a headered CSV export written by ``write_csv``, values untouched."""
    return (spark.read.schema(schema).option("header", True).option("escape", '"').option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def write_json_records(df: DataFrame, path: str) -> str:
    """One JSON object per row (JSON Lines), nulls kept as JSON null."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return path


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict | None = None) -> None:
    """Append to or replace a database table."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def materialize(df: DataFrame, name: str, as_view: bool = False, path: str | None = None) -> str:
    """Create or replace a catalog table (or a temporary view) from a frame."""
    if as_view:
        df.createOrReplaceTempView(name)
        return name
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return name
