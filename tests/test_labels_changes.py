"""Labels and change-log merges on small hand-written inputs."""

import os
import random

import pytest

from pyspark.sql import functions as F

from fleetspark.operators.changes import apply_feed, change_feed, change_functions, merge_changes, version_history
from fleetspark.operators.labels import clip_rul, per_cycle_rows, rul_from_truth, rul_labels
from fleetspark.operators.quality import duplicate_rows
from fleetspark.schemas import REDUCED_COLUMNS, REDUCED_VALUE_COLUMNS
from fleetspark.sources.tables import load


def test_rul_labels(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (1, 3), (2, 5)], "unit_id bigint, time_in_cycles bigint")
    got = sorted(tuple(r) for r in rul_labels(df).collect())
    assert got == [(1, 1, 2), (1, 2, 1), (1, 3, 0), (2, 5, 0)]


def test_rul_from_truth_joins_by_key(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (1, 3), (9, 4)], "unit_id bigint, time_in_cycles bigint")
    truth = spark.createDataFrame([(1, 10), (5, 7)], "unit_id bigint, rul bigint")
    got = sorted(tuple(r) for r in rul_from_truth(df, truth).collect())
    assert got == [(1, 1, 12), (1, 2, 11), (1, 3, 10), (9, 4, None)]


def test_clip_keeps_null(spark):
    df = spark.createDataFrame([(149,), (150,), (151,), (None,)], "rul bigint")
    assert [r[0] for r in clip_rul(df, 150).collect()] == [149, 150, 150, None]


def test_duplicate_rows_nulls_equal(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (None, "e")], "k bigint, v string")
    assert sorted(r["v"] for r in duplicate_rows(df, ["k"]).collect()) == ["a", "b", "d", "e"]


def test_per_cycle_rows(spark):
    df = spark.createDataFrame([(1, 1, 1.0), (1, 1, 1.0), (1, 1, 3.0), (1, 2, None), (1, 3, float("nan")),
                                (1, 3, 2.0)], "unit_id bigint, time_in_cycles bigint, x double")
    got = {r["time_in_cycles"]: r["x"] for r in per_cycle_rows(df, ["x"]).collect()}
    assert got[1] == 2.0 and got[2] is None and got[3] != got[3]


def _change(seq, action, unit, cycle, value):
    return (seq, action, unit, cycle, *([value] + [0.0] * (len(REDUCED_VALUE_COLUMNS) - 1)))


CHANGE_SCHEMA = "change_seq bigint, action string, unit_id bigint, time_in_cycles bigint, " + ", ".join(
    f"{c} double" for c in REDUCED_VALUE_COLUMNS)


def _state(df):
    return {(r["unit_id"], r["time_in_cycles"]): r[REDUCED_VALUE_COLUMNS[0]] for r in df.collect()}


def test_merge_cases(spark):
    rows = [
        _change(1, "INSERT", 1, 1, 1.0), _change(2, "INSERT", 1, 1, 2.0),     # present: insert ignored
        _change(3, "INSERT", 1, 2, 1.0), _change(4, "UPDATE", 1, 2, 5.0),     # update replaces
        _change(5, "INSERT", 1, 3, 1.0), _change(6, "DELETE", 1, 3, None),    # delete removes
        _change(7, "UPDATE", 1, 4, 9.0), _change(8, "DELETE", 1, 5, None),    # absent: ignored
        _change(10, "UPDATE", 1, 6, 7.0), _change(9, "INSERT", 1, 6, 3.0),    # arrives out of order
        _change(11, "UPSERT", 1, 7, 1.0), _change(12, None, 1, 7, 1.0),       # unknown actions ignored
        _change(13, "INSERT", 1, 8, 1.0), _change(13, "INSERT", 1, 8, 1.0),   # delivered twice
        _change(14, "DELETE", 1, 8, None), _change(15, "INSERT", 1, 8, 4.0),  # re-inserted after delete
    ]
    got = _state(merge_changes(spark.createDataFrame(rows, CHANGE_SCHEMA)))
    assert got == {(1, 1): 1.0, (1, 2): 5.0, (1, 6): 7.0, (1, 8): 4.0}


def _python_merge(rows):
    state = {}
    for seq, action, unit, cycle, value, *_ in sorted(set(rows), key=lambda r: r[0]):
        key = (unit, cycle)
        if action == "INSERT" and key not in state:
            state[key] = value
        elif action == "UPDATE" and key in state:
            state[key] = value
        elif action == "DELETE":
            state.pop(key, None)
    return state


def test_merge_matches_sequential_fold_and_batches(spark):
    rng = random.Random(7)
    actions = ["INSERT", "UPDATE", "DELETE", "INSERT", None, "TRUNCATE"]
    rows = [_change(seq, rng.choice(actions), 1, rng.randint(1, 6), float(rng.randint(0, 9)))
            for seq in rng.sample(range(1, 5000), 300)]
    expected = _python_merge(rows)
    df = spark.createDataFrame(rows, CHANGE_SCHEMA)
    assert _state(merge_changes(df)) == expected
    # Tiny buckets force several folding levels; the result must not change.
    fn = F.col("fn")
    fns = change_functions(df, fanout=4).where(fn["a_set"])
    assert _state(fns.select("unit_id", "time_in_cycles", "fn.a_vals.*")) == expected
    # Applying the log in two batches, in sequence order, gives the same target.
    first = merge_changes(df.where(F.col("change_seq") < 2500))
    assert _state(merge_changes(df.where(F.col("change_seq") >= 2500), target=first)) == expected


def test_change_feed_law(spark):
    schema = "unit_id bigint, time_in_cycles bigint, " + ", ".join(f"{c} double" for c in REDUCED_VALUE_COLUMNS)
    zeros = [0.0] * (len(REDUCED_VALUE_COLUMNS) - 1)
    before = spark.createDataFrame([(1, 1, 1.0, *zeros), (1, 2, float("nan"), *zeros), (1, 3, None, *zeros)],
                                   schema)
    after = spark.createDataFrame([(1, 1, 2.0, *zeros), (1, 2, float("nan"), *zeros), (1, 4, 4.0, *zeros)],
                                  schema)
    feed = change_feed(before, after)
    actions = {(r["time_in_cycles"]): r["_action"] for r in feed.collect()}
    assert actions == {1: "UPDATE", 3: "DELETE", 4: "INSERT"}
    rebuilt = apply_feed(before, feed)
    canon = lambda df: sorted((tuple("nan" if v != v else v for v in r)) for r in df.collect())
    assert canon(rebuilt.select(*after.columns)) == canon(after)


def test_labels_end_at_zero_per_unit(spark):
    # Made-up cycles for three units, out of order and with a repeated reading.
    rows = [(u, c) for u, n in ((1, 5), (2, 3), (3, 1)) for c in range(n, 0, -1)] + [(1, 5)]
    df = spark.createDataFrame(rows, "unit_id bigint, time_in_cycles bigint").repartition(3)
    ends = rul_labels(df).groupBy("unit_id").agg(F.min("rul").alias("m")).collect()
    assert {r["m"] for r in ends} == {0}


def test_change_feed_law_on_tables(spark, sf001):
    from fleetspark.plans.queries import FEED_SPLIT_AT
    from fleetspark.sources.tables import load
    log = load(spark, sf001, "reading_changes")
    before = merge_changes(log.where(F.col("committed_at") < F.lit(FEED_SPLIT_AT)))
    after = merge_changes(log)
    rebuilt = apply_feed(before, change_feed(before, after))
    canon = lambda df: sorted(tuple("nan" if v != v else v for v in r) for r in df.select(*after.columns).collect())
    assert canon(rebuilt) == canon(after)


def test_version_history_counts_on_after_a_delete(spark):
    rows = [_change(1, "UPDATE", 1, 1, 0.0), _change(2, "INSERT", 1, 1, 1.0), _change(3, "INSERT", 1, 1, 2.0),
            _change(4, "UPDATE", 1, 1, None), _change(5, "DELETE", 1, 1, None), _change(6, "DELETE", 1, 1, None),
            _change(7, "UPDATE", 1, 1, 4.0), _change(8, "INSERT", 1, 1, 5.0), _change(9, None, 1, 1, 6.0)]
    log = spark.createDataFrame(rows + rows[3:4], CHANGE_SCHEMA).withColumn("committed_at", F.lit("2024-01-01"))
    got = version_history(log).select("version", "valid_from_seq", "valid_to_seq", "is_current", REDUCED_VALUE_COLUMNS[0])
    assert sorted(tuple(r) for r in got.collect()) == [(1, 2, 4, False, 1.0), (2, 4, 5, False, None), (3, 8, None, True, 5.0)]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_version_history_holds_every_past_target(spark, data_root, tables):
    log = load(spark, os.path.join(data_root, tables), "reading_changes")
    history = version_history(log).persist()
    last = log.agg(F.max("change_seq")).first()[0]
    for seq in (last // 3, last // 2, last):
        then = history.where((F.col("valid_from_seq") <= seq) & (F.col("valid_to_seq").isNull() | (F.col("valid_to_seq") > seq)))
        expected = merge_changes(log.where(F.col("change_seq") <= seq)).select(REDUCED_COLUMNS)
        assert then.count() == expected.count()
        assert then.select(REDUCED_COLUMNS).exceptAll(expected).isEmpty()
    history.unpersist()
