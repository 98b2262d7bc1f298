"""Several stores that take in the batches of a stream together, or not at all.

Every attempt to process a batch writes to folders of its own, ``<path>/<store>/attempt=<id>``.
One small file in ``<path>/commits`` then makes all of them visible at once. Data of an attempt
that stopped between two stores is never read, and a batch that already has its commit is
skipped when the stream replays it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetspark.streaming.versioned import _fs


class JointStores:
    """``formats`` names each store's file format and its options."""

    def __init__(self, spark: SparkSession, path: str, formats: dict[str, tuple[str, dict]]):
        self.spark, self.path, self.formats = spark, path.rstrip("/"), formats

    def commits(self) -> dict[int, str]:
        """Attempt that each committed batch was taken in by, by batch id; one file name for each."""
        fs, _, jvm = _fs(self.spark, self.path)
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.path}/commits")
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return {int(batch): attempt for batch, attempt in (n.split("-") for n in names if not n.startswith((".", "_")))}

    def attempt(self) -> str:
        return uuid.uuid4().hex

    def write(self, attempt: str, store: str, rows: DataFrame) -> None:
        kind, options = self.formats[store]
        rows.write.format(kind).options(**options).save(f"{self.path}/{store}/attempt={attempt}")

    def commit(self, batch_id: int, attempt: str) -> None:
        fs, _, jvm = _fs(self.spark, self.path)
        fs.create(jvm.org.apache.hadoop.fs.Path(f"{self.path}/commits/{batch_id}-{attempt}"), False).close()

    def read(self, store: str, schema: T.StructType, attempts: list[str] | None = None) -> DataFrame:
        """Rows of all committed attempts, or of the given ones."""
        kind, options = self.formats[store]
        attempts = list(self.commits().values()) if attempts is None else attempts
        if not attempts:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(T.StructType([*schema.fields, T.StructField("attempt", T.StringType())])).format(kind).options(**options)
        known = self.spark.createDataFrame([(a,) for a in attempts], "attempt string")
        return rows.load(f"{self.path}/{store}").join(F.broadcast(known), "attempt", "left_semi").select(*schema.names)
