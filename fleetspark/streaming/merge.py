"""Apply a stream of changes to the keyed readings target, once a minute.

The stream keeps, per key, the composition of all its changes so far (see
``operators.changes``) and the highest sequence number applied. A micro-batch
composes its own changes of a key onto that state when they all come after
it, which needs no history. Only keys that receive a change older than one
already applied (a late arrival, or a repeat delivery) are folded again from
the stored raw changes of those keys, so the result is always the merge in
sequence order. The target is the state's present keys and values.

State and raw changes are stored in buckets by a hash of the key. A batch reads
and rewrites only the buckets that its changes fall into, and commits them
atomically; a replayed batch finds its version and is skipped, and Spark runs no
batch when no new changes have arrived. Re-folding late keys reads only their buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.operators.changes import _compose, change_functions
from fleetspark.schemas import KEY_COLUMNS, REDUCED_VALUE_COLUMNS
from fleetspark.streaming.buckets import BucketedTable


def key_bucket(buckets: int):
    return F.pmod(F.xxhash64(*[F.col(k) for k in KEY_COLUMNS]), F.lit(buckets)).cast("int")


def _fold(changes: DataFrame, seq: str) -> DataFrame:
    """(keys, fn, max_seq) of a set of raw changes."""
    return change_functions(changes, KEY_COLUMNS, REDUCED_VALUE_COLUMNS, seq, "action", with_max_seq=True)


def target_of(state: DataFrame) -> DataFrame:
    """Present keys and their values."""
    return (state.where(F.col("fn")["a_set"])
            .select(*KEY_COLUMNS, *[F.col("fn")["a_vals"][c].alias(c) for c in REDUCED_VALUE_COLUMNS]))


def read_target(spark: SparkSession, state_path: str) -> DataFrame:
    from fleetspark.schemas import REDUCED_SCHEMA
    state = BucketedTable(spark, state_path).read()
    return spark.createDataFrame([], REDUCED_SCHEMA) if state is None else target_of(state)


def stream_merge(changes: DataFrame, state_path: str, store_path: str, checkpoint: str,
                 interval: str = "1 minute", available_now: bool = False, buckets: int = 16,
                 seq: str = "change_seq"):
    """Start the merge. All runs on the same state need the same number of ``buckets``."""
    spark = changes.sparkSession
    state_table = BucketedTable(spark, state_path)
    columns = changes.columns

    def apply(batch: DataFrame, batch_id: int) -> None:
        if state_table.is_committed(batch_id):
            return
        batch = batch.select(*columns).dropDuplicates().persist()
        touched = [r[0] for r in batch.select(key_bucket(buckets)).distinct().collect()]
        # One writer task per bucket: a shuffle of this micro-batch only, and one file per bucket.
        (batch.withColumn("bucket", key_bucket(buckets)).repartition(buckets, "bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(f"{store_path.rstrip('/')}/batch={batch_id}"))
        incoming = _fold(batch, seq).join(batch.groupBy(*KEY_COLUMNS).agg(F.min(seq).alias("min_seq")),
                                          KEY_COLUMNS)
        current = state_table.read(touched)
        if current is None:
            new_state = incoming.drop("min_seq")
        else:
            cur = current.select(*KEY_COLUMNS, F.col("fn").alias("cur_fn"), F.col("max_seq").alias("cur_max"))
            joined = cur.join(incoming, KEY_COLUMNS, "full_outer")
            late = F.col("cur_max").isNotNull() & F.col("min_seq").isNotNull() & (F.col("min_seq") <= F.col("cur_max"))
            in_order = joined.where(~late).select(
                *KEY_COLUMNS,
                F.when(F.col("fn").isNull(), F.col("cur_fn")).when(F.col("cur_fn").isNull(), F.col("fn"))
                .otherwise(_compose(F.col("cur_fn"), F.col("fn"))).alias("fn"),
                F.greatest("cur_max", "max_seq").alias("max_seq"))
            late_keys = joined.where(late).select(*KEY_COLUMNS).persist()
            hit = [r[0] for r in late_keys.select(key_bucket(buckets)).distinct().collect()]
            new_state = in_order
            if hit:
                history = (spark.read.parquet(store_path).where(F.col("bucket").isin(hit))
                           .drop("batch", "bucket").join(late_keys, KEY_COLUMNS, "left_semi"))
                new_state = in_order.unionByName(_fold(history, seq))
            late_keys.unpersist()
        state_table.commit(batch_id, new_state.withColumn("bucket", key_bucket(buckets)), touched)
        batch.unpersist()

    writer = changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
