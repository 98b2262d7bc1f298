"""Merging a change log into a keyed table, and diffing two table versions.

A change is a function on the state of its key (absent, or present with
values): INSERT sets values only when absent, UPDATE replaces them only when
present, DELETE removes, anything else is the identity. Such functions are
closed under composition, and composition is associative, so a key's changes
can be folded in ascending ``change_seq`` in pieces: first within buckets of
``fanout`` consecutive sequence numbers, then the bucket results within
buckets ``fanout`` times wider, and so on. No group ever holds more than
``fanout`` items, however many changes one key receives, and the result does
not depend on how the log was split into batches or in which order rows arrive.

A composed function is a struct:
  a_set, a_vals   what it does to an absent key (become present with a_vals?)
  p_mode, p_vals  what it does to a present key: 0 remove, 1 keep, 2 set p_vals
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.schemas import KEY_COLUMNS, REDUCED_VALUE_COLUMNS

REMOVE, KEEP, SET = 0, 1, 2


def _effect(action: Column, values: Column) -> Column:
    return F.struct(
        (action == "INSERT").alias("a_set"),
        F.when(action == "INSERT", values).alias("a_vals"),
        F.when(action == "UPDATE", F.lit(SET)).when(action == "DELETE", F.lit(REMOVE))
        .otherwise(F.lit(KEEP)).alias("p_mode"),
        F.when(action == "UPDATE", values).alias("p_vals"),
    )


def _compose(f: Column, g: Column) -> Column:
    """g after f."""
    a_set = F.when(f["a_set"], g["p_mode"] != REMOVE).otherwise(g["a_set"])
    a_vals = (F.when(f["a_set"], F.when(g["p_mode"] == KEEP, f["a_vals"])
                     .when(g["p_mode"] == SET, g["p_vals"]))
              .otherwise(g["a_vals"]))
    p_mode = (F.when(f["p_mode"] == REMOVE, F.when(g["a_set"], F.lit(SET)).otherwise(F.lit(REMOVE)))
              .when(f["p_mode"] == KEEP, g["p_mode"])
              .otherwise(F.when(g["p_mode"] == REMOVE, F.lit(REMOVE)).otherwise(F.lit(SET))))
    p_vals = (F.when(f["p_mode"] == REMOVE, F.when(g["a_set"], g["a_vals"]))
              .when(f["p_mode"] == KEEP, g["p_vals"])
              .otherwise(F.when(g["p_mode"] == KEEP, f["p_vals"]).when(g["p_mode"] == SET, g["p_vals"])))
    return F.struct(a_set.alias("a_set"), a_vals.alias("a_vals"), p_mode.alias("p_mode"),
                    p_vals.alias("p_vals"))


def _fold_sorted(items: Column, values_type: str) -> Column:
    """Compose an array of (seq, fn) structs in ascending seq."""
    identity = F.struct(F.lit(False).alias("a_set"), F.lit(None).cast(values_type).alias("a_vals"),
                        F.lit(KEEP).alias("p_mode"), F.lit(None).cast(values_type).alias("p_vals"))
    ordered = F.array_sort(items)
    return F.aggregate(ordered, identity, lambda acc, x: _compose(acc, x["fn"]))


def change_functions(changes: DataFrame, keys: list[str] = KEY_COLUMNS,
                     value_cols: list[str] = REDUCED_VALUE_COLUMNS, seq: str = "change_seq",
                     action: str = "action", fanout: int = 1024, with_max_seq: bool = False) -> DataFrame:
    """One composed function per key: (keys..., fn), plus ``max_seq`` when asked."""
    values = F.struct(*[F.col(c).cast("double").alias(c) for c in value_cols])
    values_type = "struct<" + ",".join(f"{c}:double" for c in value_cols) + ">"
    distinct = changes.select(*keys, seq, action, *value_cols).dropDuplicates()
    level = distinct.select(*keys, F.col(seq).alias("_seq"), F.col(seq).alias("_max"),
                            _effect(F.col(action), values).alias("fn"))
    max_seq = distinct.agg(F.max(seq)).first()[0]
    span = 1
    while True:
        span *= fanout
        bucket = F.floor(F.col("_seq") / F.lit(span))
        last = max_seq is None or span > max(max_seq, 0)
        grouping = [*keys] if last else [*keys, bucket.alias("_bucket")]
        level = (level.groupBy(*grouping)
                 .agg(F.min("_seq").alias("_seq"), F.max("_max").alias("_max"),
                      _fold_sorted(F.collect_list(F.struct(F.col("_seq").alias("seq"), F.col("fn").alias("fn"))),
                                   values_type).alias("fn")))
        if last:
            extra = [F.col("_max").alias("max_seq")] if with_max_seq else []
            return level.select(*keys, "fn", *extra)
        level = level.drop("_bucket")


def _net_changes(changes: DataFrame, keys: list[str], value_cols: list[str], seq: str, action: str) -> DataFrame:
    """What a whole log leaves of each key: its last DELETE, and the first INSERT and last UPDATE after that."""
    values = F.struct(*[F.col(c).cast("double").alias(c) for c in value_cols])
    log = (changes.where(F.col(action).isin("INSERT", "UPDATE", "DELETE"))
           .select(*keys, F.col(seq).alias("_seq"), F.col(action).alias("_action"), values.alias("_vals")))
    deletes = (log.where(F.col("_action") == "DELETE").groupBy(*[F.col(k).alias(f"_key_{k}") for k in keys])
               .agg(F.max("_seq").alias("_deleted")))
    same_key = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys]
    counts = F.col("_deleted").isNull() | (F.col("_seq") > F.col("_deleted"))
    inserted = F.when(counts & (F.col("_action") == "INSERT"), F.col("_seq"))
    updated = F.when(counts & (F.col("_action") == "UPDATE"), F.col("_seq"))
    return (log.join(deletes, same_key, "left").groupBy(*keys)
            .agg(F.max("_deleted").alias("_deleted"),
                 F.min(inserted).alias("_inserted"), F.min_by("_vals", inserted).alias("_insert"),
                 F.max(updated).alias("_updated"), F.max_by("_vals", updated).alias("_update")))


def merge_changes(changes: DataFrame, target: DataFrame | None = None, keys: list[str] = KEY_COLUMNS,
                  value_cols: list[str] = REDUCED_VALUE_COLUMNS, seq: str = "change_seq",
                  action: str = "action") -> DataFrame:
    """The target after applying every change in sequence order (empty target when None).

    INSERT of a present key is ignored (first write wins), UPDATE and DELETE
    of an absent key are ignored, and unknown or null actions are ignored.
    """
    net = _net_changes(changes, keys, value_cols, seq, action)
    state = F.when(F.col("_updated") > F.col("_inserted"), F.col("_update")).otherwise(F.col("_insert"))
    if target is not None:
        current = target.select(*keys, F.struct(*[F.col(c).cast("double").alias(c) for c in value_cols]).alias("_cur"))
        net = current.join(net, keys, "full_outer")
        stays = F.col("_cur").isNotNull() & F.col("_deleted").isNull()
        state = F.when(stays, F.coalesce("_update", "_cur")).otherwise(state)
    return (net.select(*keys, state.alias("_new")).where(F.col("_new").isNotNull())
            .select(*keys, *[F.col("_new")[c].alias(c) for c in value_cols]))


def version_history(changes: DataFrame, keys: list[str] = KEY_COLUMNS, value_cols: list[str] = REDUCED_VALUE_COLUMNS,
                    seq: str = "change_seq", action: str = "action", moment: str = "committed_at") -> DataFrame:
    """Every state each key has had, with the change that started it and the one that ended it.

    A key is present after an INSERT and absent after a DELETE, whether or not these took
    effect, so the nearest earlier one of the two tells if a change applies. The versions
    that no change has ended are the merged target.
    """
    log = (changes.where(F.col(action).isin("INSERT", "UPDATE", "DELETE"))
           .select(*keys, F.col(seq).alias("valid_from_seq"), F.col(moment).cast("timestamp_ntz").alias("valid_from"),
                   F.col(action).alias("_action"), *[F.col(c).cast("double").alias(c) for c in value_cols])
           .dropDuplicates())
    in_order = Window.partitionBy(*keys).orderBy("valid_from_seq")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    decides = F.when(F.col("_action") != "UPDATE", F.col("_action") == "INSERT")
    present = F.coalesce(F.last(decides, ignorenulls=True).over(earlier), F.lit(False))
    applied = log.withColumn("_present", present).where(F.col("_present") == (F.col("_action") != "INSERT"))
    return (applied
            .withColumn("version", F.count_if(F.col("_action") != "DELETE")
                        .over(in_order.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
            .withColumn("valid_to_seq", F.lead("valid_from_seq").over(in_order))
            .withColumn("valid_to", F.lead("valid_from").over(in_order))
            .where(F.col("_action") != "DELETE")
            .select(*keys, "version", "valid_from_seq", "valid_to_seq", "valid_from", "valid_to",
                    F.col("valid_to_seq").isNull().alias("is_current"), *value_cols))


def change_feed(before: DataFrame, after: DataFrame, keys: list[str] = KEY_COLUMNS,
                value_cols: list[str] = REDUCED_VALUE_COLUMNS) -> DataFrame:
    """Inserts, updates and deletes that turn ``before`` into ``after``.

    Values compare null-safely and NaN equals NaN. Applying the feed to
    ``before`` gives ``after``.
    """
    b = before.select(*keys, F.struct(*value_cols).alias("_b"), F.lit(True).alias("_in_b"))
    a = after.select(*keys, F.struct(*value_cols).alias("_a"), F.lit(True).alias("_in_a"))
    joined = b.join(a, keys, "full_outer")
    same = None
    for c in value_cols:
        eq = F.col("_b")[c].eqNullSafe(F.col("_a")[c])
        same = eq if same is None else same & eq
    act = (F.when(F.col("_in_b").isNull(), F.lit("INSERT"))
           .when(F.col("_in_a").isNull(), F.lit("DELETE"))
           .when(~same, F.lit("UPDATE")))
    vals = F.when(F.col("_in_a").isNull(), F.col("_b")).otherwise(F.col("_a"))
    return (joined.select(*keys, vals.alias("_v"), act.alias("_action")).where(F.col("_action").isNotNull())
            .select(*keys, *[F.col("_v")[c].alias(c) for c in value_cols], "_action"))


def apply_feed(target: DataFrame, feed: DataFrame, keys: list[str] = KEY_COLUMNS,
               value_cols: list[str] = REDUCED_VALUE_COLUMNS) -> DataFrame:
    """Apply a change feed (insert, replace, remove) to a keyed table."""
    kept = target.join(feed.select(*keys), keys, "left_anti").select(*keys, *value_cols)
    added = feed.where(F.col("_action") != "DELETE").select(*keys, *value_cols)
    return kept.unionByName(added)
