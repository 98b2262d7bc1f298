"""Load dirty tables into a store whose keys and references hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repair_load(tables: dict[str, DataFrame], references: list[tuple[str, str, str]], store: str) -> DataFrame:
    """Store the rows of each table that keep it intact, put the others aside, and return the fate of every key.

    ``tables`` are in load order, keyed by their first column; ``references`` are (table, column, referenced
    table). Equal rows count once. A key with several different rows is a ``conflict``; a row that names a
    key that was not loaded is an ``orphan``. Loaded rows go to ``<store>/loaded/<table>``, the others, with
    their reason, to ``<store>/quarantine/<table>``. Rows without a key are a conflict.

    References are checked by their distinct values, so a much-used key is looked up once.
    """
    loaded, fates = {}, []
    for name, table in tables.items():
        spark, key = table.sparkSession, table.columns[0]
        rows = table.groupBy(*table.columns).agg(F.count("*").alias("_copies"))
        keys = rows.groupBy(F.col(key).alias("row_key")).agg(
            F.sum("_copies").alias("rows_read"), F.count("*").alias("versions"), F.first(F.struct(*table.columns)).alias("row"))
        alone = (F.col("versions") == 1) & F.col("row_key").isNotNull()
        lost = []
        for _, column, target in sorted(r for r in references if r[0] == name):
            named = keys.where(alone).select(F.col("row")[column].alias("_named")).distinct().where("_named is not null")
            missing = named.join(loaded[target].withColumnRenamed(loaded[target].columns[0], "_named"), "_named", "left_anti")
            flag = f"_lost_{column}"
            keys = keys.join(missing.select(F.col("_named").alias(f"{flag}_key"), F.lit(True).alias(flag)),
                             F.col("row")[column] == F.col(f"{flag}_key"), "left")
            lost.append(F.when(alone & F.col(flag), F.lit(column)))
        missing_references = F.array_compact(F.array(*lost)) if lost else F.array().cast("array<string>")
        status = F.when(~alone, "conflict").when(F.size("missing_references") > 0, "orphan").otherwise("loaded")
        (keys.withColumn("missing_references", missing_references).withColumn("status", status)
         .select("row_key", "rows_read", "versions", "status", "missing_references", "row").write.parquet(f"{store}/fates/{name}"))

        fate = spark.read.parquet(f"{store}/fates/{name}")
        fate.where("status = 'loaded'").select("row.*").write.parquet(f"{store}/loaded/{name}")
        loaded[name] = spark.read.parquet(f"{store}/loaded/{name}").select(key)
        bad = fate.where("status <> 'loaded'").select(F.col("row_key").alias("_key"), F.col("status").alias("reason"), "missing_references")
        rows.join(bad, F.col(key).eqNullSafe(F.col("_key"))).drop("_copies", "_key").write.parquet(f"{store}/quarantine/{name}")
        fates.append(fate.select(F.lit(name).alias("table_name"), F.col("row_key").cast("long").alias("row_key"),
                                 "rows_read", "versions", "status", "missing_references"))
    return reduce(DataFrame.union, fates)
