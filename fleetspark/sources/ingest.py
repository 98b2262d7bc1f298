"""Bulk and continuous loading of staged Parquet files into a landing table.

The stage is a folder and a file-name glob; a regular expression on the file
name selects what is loaded. Source columns are matched to the landing
columns by name, ignoring case; unmatched source columns are ignored and
landing columns without a source are null. A row holding a value that cannot
be cast is kept aside and counted.

Loads are committed through a ledger: the rows of one load are written to
``<landing>/load_id=<id>`` first, then one ledger row per file records its
fate. A file that cannot be read, or that gives fewer rows than its footer
promises, is recorded as failed: none of its rows are shown, and the next load
tries it again. Readers see only loads in the ledger, a file that some load has
committed is never loaded again, and a load interrupted before its ledger rows
is invisible and is simply redone.
"""

from __future__ import annotations

import datetime as dt
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetspark.functions.columns import moment

LEDGER_SCHEMA = T.StructType([
    T.StructField("load_id", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("file_path", T.StringType()), T.StructField("row_count", T.LongType()),
    T.StructField("error_count", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _exists(spark, path):
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    if not _exists(spark, ledger):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)


def read_landing(spark: SparkSession, landing: str, ledger: str, schema: T.StructType) -> DataFrame:
    """Rows of every committed load, without those of files that failed in it."""
    if not _exists(spark, landing):
        return spark.createDataFrame([], schema)
    entries = read_ledger(spark, ledger)
    failed = entries.where("status = 'FAILED'").select("load_id", F.col("file_path").alias("source_file"))
    rows = spark.read.schema(_stored(schema).add("load_id", "string").add("loaded", "boolean")).parquet(landing).where("loaded")
    return (rows.join(entries.select("load_id").distinct(), "load_id", "left_semi")
            .join(failed, ["load_id", "source_file"], "left_anti").select(*schema.names))


def _stored(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("source_file", T.StringType())])


def staged_files(files: DataFrame, pattern: str) -> DataFrame:
    """``path`` of the listed files whose name fully matches ``pattern``, and ``_file``, the name that readers report."""
    return (files.select("path", F.col("_metadata.file_path").alias("_file"))
            .where(F.regexp_extract("path", r"[^/]*$", 0).rlike(f"^(?:{pattern})$")))


def conform(df: DataFrame, landing: T.StructType) -> DataFrame:
    """Landing columns matched by name ignoring case, cast with ``try_cast``, plus a validity flag."""
    by_lower = {c.lower(): c for c in df.columns}
    cols, bad = [], None
    for field in landing.fields:
        src = by_lower.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        value = F.col(f"`{src}`")
        cast = value.try_cast(field.dataType)
        cols.append(cast.alias(field.name))
        failed = value.isNotNull() & cast.isNull()
        bad = failed if bad is None else bad | failed
    ok = ~bad if bad is not None else F.lit(True)
    return df.select(*cols, ok.alias("loaded"), F.col("_file").alias("source_file"))


def files_by_schema(spark: SparkSession, paths: list[str]) -> list[tuple[list[str], T.StructType]]:
    """Readable files in groups that one schema fits.

    Executors read the footers of a whole group at once. A group whose schemas contradict each
    other, or that holds an unreadable file, is halved until its parts fit or a single file is left.
    """
    waiting, groups = [paths], []
    while waiting:
        some = waiting.pop()
        try:
            groups.append((some, spark.read.option("mergeSchema", True).parquet(*some).schema))
        except (PySparkException, Py4JJavaError):
            if len(some) > 1:
                waiting += [some[: len(some) // 2], some[len(some) // 2 :]]
    return groups


def loaded_files(spark: SparkSession, ledger: str, table: str) -> DataFrame:
    """Names of the files that some load of ``table`` has committed, in the column ``_file``."""
    return (read_ledger(spark, ledger).where((F.col("table_name") == table) & (F.col("status") != "FAILED"))
            .select(F.col("file_path").alias("_file")).distinct())


def load_files(spark: SparkSession, files: list[tuple[str, str]], landing_schema: T.StructType, landing_path: str,
               ledger: str, table: str, loaded_at: dt.datetime) -> DataFrame:
    """Write the rows of ``files`` (path, reported name) as one load, then commit the fate of each file in the ledger."""
    load_id = uuid.uuid4().hex
    target = f"{landing_path.rstrip('/')}/load_id={load_id}"
    stored = _stored(landing_schema).add("loaded", "boolean")
    rows = spark.createDataFrame([], stored)
    promised = spark.createDataFrame([], "source_file string, promised long")
    groups = files_by_schema(spark, [path for path, _ in files])
    for paths, schema in groups:
        found = spark.read.schema(schema).option("ignoreCorruptFiles", True).parquet(*paths).withColumn("_file", F.col("_metadata.file_path"))
        rows = rows.unionByName(conform(found, landing_schema))
        # Without a column to read, Spark counts a file's rows by its footer.
        promised = promised.union(found.groupBy("_file").agg(F.count("*")))
    rows.write.partitionBy("loaded").parquet(target)

    arrived = spark.read.schema(stored).parquet(target).groupBy("source_file").agg(
        F.count_if("loaded").alias("good"), F.count_if(~F.col("loaded")).alias("bad"))
    readable = {path for paths, _ in groups for path in paths}
    fates = spark.createDataFrame([(name, path in readable) for path, name in files], "source_file string, readable boolean")
    fates = (fates.join(promised, "source_file", "left").join(arrived, "source_file", "left")
             .withColumns({c: F.coalesce(c, F.lit(0)) for c in ("good", "bad")}))
    lost = ~F.col("readable") | (F.coalesce("promised", F.lit(0)) > F.col("good") + F.col("bad"))
    fates.select(
        F.lit(load_id).alias("load_id"), F.lit(table).alias("table_name"), F.col("source_file").alias("file_path"),
        F.when(lost, 0).otherwise(F.col("good")).alias("row_count"),
        F.when(lost, F.coalesce("promised", F.lit(1))).otherwise(F.col("bad")).alias("error_count"),
        F.when(lost, "FAILED").when(F.col("bad") > 0, "PARTIALLY_LOADED").when(F.col("good") == 0, "NO_ROWS").otherwise("LOADED").alias("status"),
        moment(loaded_at).alias("loaded_at"),
    ).write.mode("append").parquet(ledger)
    return read_ledger(spark, ledger).where(F.col("load_id") == load_id)


def copy_into(spark: SparkSession, stage: str, glob: str, landing_schema: T.StructType, landing_path: str,
              ledger: str, table: str, pattern: str = r".*[.]parquet",
              loaded_at: dt.datetime | None = None) -> DataFrame:
    """Load every staged file that no load has committed; returns the new ledger rows (empty when none)."""
    listed = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(stage)
    todo = staged_files(listed, pattern).join(loaded_files(spark, ledger, table), "_file", "left_anti").select("path", "_file").collect()
    if not todo:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return load_files(spark, sorted(map(tuple, todo)), landing_schema, landing_path, ledger, table,
                      loaded_at or dt.datetime.now().replace(microsecond=0))


def load_history(ledger: DataFrame, table: str, hours: int, as_of: dt.datetime) -> DataFrame:
    """Loads of ``table`` recorded within ``hours`` before ``as_of``."""
    start = moment(as_of) - F.make_interval(hours=F.lit(hours))
    return (ledger.where((F.col("table_name") == table) & (F.col("loaded_at") > start)
                         & (F.col("loaded_at") <= moment(as_of)))
            .orderBy(F.col("loaded_at").desc()))


def auto_ingest(spark: SparkSession, stage: str, glob: str, landing_schema: T.StructType, landing_path: str, ledger: str,
                table: str, checkpoint: str, pattern: str = r".*[.]parquet", available_now: bool = False):
    """Load newly arriving staged files with the bulk load.

    The stream follows file names only. Each batch of new names starts a bulk load of all that the
    ledger doesn't show as loaded, so files that failed before are tried again, and a batch that is
    replayed after a stop loads nothing twice.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        copy_into(spark, stage, glob, landing_schema, landing_path, ledger, table, pattern)

    names = (spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
             .option("pathGlobFilter", glob).load(stage).select("path"))
    writer = names.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()
