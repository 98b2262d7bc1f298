"""A keyed table in buckets, of which each micro-batch rewrites only those it touches.

Rows lie in ``<path>/rows/v=<batch id>/bucket=<bucket>``. A small versioned table names, for each
bucket, the batch that wrote it last; committing that table makes all of a batch's buckets
visible at once. What a stopped batch left behind is never read, and its replay overwrites it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.streaming.versioned import VersionedTable, _fs


class BucketedTable:
    """One writer per table. Choose enough buckets that a usual batch touches few of them.

    A writer removes only buckets that it wrote itself in the same run and that neither the
    newest nor the previous version refers to.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.rows = f"{path.rstrip('/')}/rows"
        self.versions = VersionedTable(spark, f"{path.rstrip('/')}/buckets", "bucket int, version long")
        self._written: set[tuple[int, int]] = set()

    def is_committed(self, version: int) -> bool:
        return self.versions.is_committed(version)

    def writers(self) -> dict[int, int]:
        """The batch that wrote each bucket last."""
        return {row["bucket"]: row["version"] for row in self.versions.read().collect()}

    def read(self, buckets: list[int] | None = None) -> DataFrame | None:
        """Rows of the given buckets, or of all; None if there are none yet."""
        chosen = {b: v for b, v in self.writers().items() if buckets is None or b in buckets}
        if not chosen:
            return None
        folders = [self._folder(v, b) for b, v in chosen.items()]
        return self.spark.read.option("basePath", self.rows).parquet(*folders).drop("v", "bucket")

    def commit(self, version: int, rows: DataFrame, buckets: list[int]) -> bool:
        """Replace the given buckets by ``rows``, which have a column ``bucket``; True when written."""
        if self.is_committed(version):
            return False
        # Rebalancing writes few files for small buckets and splits large ones over tasks.
        rows.hint("rebalance", F.col("bucket")).write.mode("overwrite").partitionBy("bucket").parquet(f"{self.rows}/v={version}")
        before = self.writers()
        after = {b: v for b, v in before.items() if b not in buckets}
        after |= {b: version for b in buckets if self._exists(version, b)}
        self.versions.commit(version, self.spark.createDataFrame(list(after.items()), "bucket int, version long").coalesce(1))
        self._written |= {(version, b) for b in buckets}
        self._prune(set(before.items()) | set(after.items()))
        return True

    def _folder(self, version: int, bucket: int) -> str:
        return f"{self.rows}/v={version}/bucket={bucket}"

    def _exists(self, version: int, bucket: int) -> bool:
        fs, folder, _ = _fs(self.spark, self._folder(version, bucket))
        return fs.exists(folder)

    def _prune(self, referred: set[tuple[int, int]]) -> None:
        for version, bucket in [w for w in self._written if (w[1], w[0]) not in referred]:
            fs, folder, _ = _fs(self.spark, self._folder(version, bucket))
            fs.delete(folder, True)
            self._written.discard((version, bucket))
