"""Data quality checks and the keyed, ordered loader for operational tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.functions.columns import missing_expr, moment
from fleetspark.schemas import ISSUE_LOG_SCHEMA


def duplicate_rows(df: DataFrame, keys: list[str] | None = None, size_col: str | None = None) -> DataFrame:
    """Every member of a group with more than one row, by key or by whole row.

    Nulls compare equal. Group sizes come from a grouped count (partial on the
    map side) joined back null-safely, so a large group is never gathered
    into one task the way a window partitioned by key would.
    """
    keys = keys or df.columns
    sizes = df.groupBy(*keys).agg(F.count("*").alias("_group_size")).where(F.col("_group_size") > 1)
    sizes = sizes.select(*[F.col(k).alias(f"_k_{i}") for i, k in enumerate(keys)], "_group_size")
    cond = None
    for i, k in enumerate(keys):
        c = df[k].eqNullSafe(sizes[f"_k_{i}"])
        cond = c if cond is None else cond & c
    joined = df.join(sizes, cond, "inner")
    out = joined.select(*[df[c] for c in df.columns], "_group_size")
    if size_col:
        return out.withColumnRenamed("_group_size", size_col)
    return out.drop("_group_size")


def _issue_id(*cols) -> F.Column:
    # A hash of the issue's fields and its row identity within this run.
    return F.xxhash64(*cols, F.monotonically_increasing_id())


def missing_value_issues(df: DataFrame, table: str, checked_at) -> DataFrame:
    """One 'missing_values' issue per column holding nulls; the detail is the count."""
    spark = df.sparkSession
    counts = df.agg(*[F.count_if(missing_expr(df, c)).alias(c) for c in df.columns]).first()
    rows = [(table, c, "missing_values", str(counts[c])) for c in df.columns if counts[c]]
    issues = spark.createDataFrame(rows, "table_name string, column_name string, issue_type string, "
                                         "issue_details string")
    return issues.withColumn("checked_at", moment(checked_at))


def duplicate_issues(df: DataFrame, table: str, keys: list[str], checked_at) -> DataFrame:
    """One 'duplicate_rows' issue per member of a duplicated key group, holding that row as JSON."""
    dups = duplicate_rows(df, keys)
    return dups.select(
        F.lit(table).alias("table_name"), F.lit("primary_keys").alias("column_name"),
        F.lit("duplicate_rows").alias("issue_type"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}).alias("issue_details"),
        moment(checked_at).alias("checked_at"))


def quality_findings(tables: dict[str, DataFrame], checked_at) -> DataFrame:
    """Missing-value and duplicate-key findings of every table (key = first column)."""
    parts = []
    for name, df in tables.items():
        parts.append(missing_value_issues(df, name, checked_at))
        parts.append(duplicate_issues(df, name, [df.columns[0]], checked_at))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def append_issues(spark: SparkSession, findings: DataFrame, log_path: str) -> DataFrame:
    """Append findings (with ids) to the issue log, creating it when absent; returns the log."""
    with_ids = findings.select(
        _issue_id("table_name", "column_name", "issue_type", "issue_details", "checked_at").alias("id"),
        "table_name", "column_name", "issue_type", "issue_details", "checked_at")
    if not _exists(spark, log_path):
        spark.createDataFrame([], ISSUE_LOG_SCHEMA).write.mode("overwrite").parquet(log_path)
    with_ids.write.mode("append").parquet(log_path)
    return spark.read.schema(ISSUE_LOG_SCHEMA).parquet(log_path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def key_check(df: DataFrame, key: str, existing_keys: DataFrame | None = None) -> dict:
    """Rows, null keys, repeated keys and keys already present in the store."""
    stats = df.agg(F.count("*").alias("rows"), F.count_if(F.col(key).isNull()).alias("null_keys"),
                   F.count(key).alias("keyed"), F.count_distinct(key).alias("distinct_keys")).first()
    present = 0
    if existing_keys is not None:
        present = df.join(existing_keys, key, "left_semi").limit(1).count()
    return {"rows": stats["rows"], "null_keys": stats["null_keys"],
            "repeated": stats["keyed"] - stats["distinct_keys"], "present": present}


def load_tables(spark: SparkSession, tables: list[tuple[str, DataFrame]], store: str) -> DataFrame:
    """Append tables to a keyed store in order, stopping at the first that fails its key check.

    A table fails when its key (first column) is null anywhere, repeats, or is
    already in the store; a failed table writes nothing and later tables are
    not attempted. Returns one status row per table.
    """
    results = []
    stopped = False
    for order, (name, df) in enumerate(tables, start=1):
        if stopped:
            results.append((name, order, df.count(), "not_run", 0))
            continue
        key = df.columns[0]
        path = f"{store.rstrip('/')}/{name}"
        existing = spark.read.parquet(path).select(key) if _exists(spark, path) else None
        check = key_check(df, key, existing)
        if check["null_keys"] or check["repeated"] or check["present"]:
            results.append((name, order, check["rows"], "failed", 0))
            stopped = True
            continue
        df.write.mode("append").parquet(path)
        results.append((name, order, check["rows"], "loaded", check["rows"]))
    return spark.createDataFrame(results, "table_name string, load_order int, rows_read bigint, "
                                          "status string, rows_loaded bigint")

