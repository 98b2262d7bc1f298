"""Access to the fleet tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetspark.functions.columns import lower_columns


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_files(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Folder and file-name pattern of a table's Parquet files: a folder of part files or a single file."""
    path = table_path(data_dir, name)
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(place).isDirectory():
        return path, "*.parquet"
    return data_dir, f"{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; column names are lower-cased at the edge."""
    return lower_columns(spark.read.parquet(table_path(data_dir, name)))


def readings(spark: SparkSession, data_dir: str, name: str = "sensor_readings") -> DataFrame:
    return load(spark, data_dir, name)
