"""Survival, drift, gap filling, repaired loads and prediction trends against plain versions."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetspark.operators import drift, gaps
from fleetspark.plans import modeling, queries
from fleetspark.schemas import FEATURE_COLUMNS, LOAD_ORDER, REFERENCES


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_survival_curve(spark, data_root, folder):
    tables = [pd.read_parquet(f"{data_root}/{folder}/{n}.parquet") for n in ("sensor_readings", "sensor_readings_open")]
    failed, running = (t.groupby("unit_id").time_in_cycles.max().to_dict() for t in tables)
    lives = {**running, **failed}
    expected, survival = [], 1.0
    for cycle in sorted(set(failed.values())):
        at_risk, failures = sum(v >= cycle for v in lives.values()), sum(v == cycle for v in failed.values())
        survival *= 1 - failures / at_risk
        expected.append((cycle, at_risk, failures, pytest.approx(survival)))
    assert sorted(map(tuple, queries.fleet_survival_curve(spark, f"{data_root}/{folder}").collect())) == expected


def test_distance_of_distributions(spark):
    rng = np.random.RandomState(4)
    first = pd.DataFrame({"a": rng.randint(0, 9, 500) * 1.0, "b": rng.rand(500), "c": np.nan, "d": 1.0})
    second = pd.DataFrame({"a": rng.randint(2, 9, 300) * 1.0, "b": rng.rand(300) ** 2, "c": 1.0, "d": 1.0})
    first.loc[:20, "a"] = np.nan
    got = {r["feature"]: tuple(r)[1:] for r in drift.distribution_distance(spark.createDataFrame(first), spark.createDataFrame(second), list("abcd")).collect()}
    for c in "abd":
        x, y = (np.sort(t[c].dropna()) for t in (first, second))
        at = np.r_[x, y]
        gap = np.abs(np.searchsorted(x, at, "right") / len(x) - np.searchsorted(y, at, "right") / len(y)).max()
        assert got[c] == (len(x), len(y), 500 - len(x), 300 - len(y), pytest.approx(gap))
    assert got["c"] == (0, 300, 500, 0, None)


def test_live_drift_names_every_feature(spark, data_root):
    out = queries.live_sensor_drift(spark, f"{data_root}/odd").collect()
    assert sorted(r["feature"] for r in out) == sorted(FEATURE_COLUMNS) and all(0 <= r["distance"] <= 1 for r in out)


def test_gaps_are_filled_along_lines(spark):
    nan = math.nan
    rows = [(1, 1, None, 5.0, None), (1, 2, 2.0, 5.0, nan), (1, 2, 4.0, None, None), (1, 2, 4.0, None, None), (1, 4, nan, 5.0, None), (1, 8, 9.0, 5.0, None),
            (1, 9, None, 5.0, None), (2, 1, 1.0, 1.0, 1.0)]
    out = gaps.fill_gaps(spark.createDataFrame(rows, "unit_id long, time_in_cycles long, x double, y double, z double"), ["x", "y", "z"])
    assert sorted(map(tuple, out.collect())) == [
        (1, 1, 3.0, 5.0, None, ["x"]), (1, 2, 3.0, 5.0, None, []), (1, 4, 5.0, 5.0, None, ["x"]), (1, 8, 9.0, 5.0, None, []),
        (1, 9, 9.0, 5.0, None, ["x"]), (2, 1, 1.0, 1.0, 1.0, [])]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_repaired_load(spark, data_root, folder):
    tables = {n: pd.read_parquet(f"{data_root}/{folder}/{n}.parquet").astype(object).where(lambda t: t.notna(), None) for n in LOAD_ORDER}
    loaded, expected = defaultdict(set), []
    for name, table in tables.items():
        versions = defaultdict(list)
        for row in table.itertuples(index=False):
            versions[row[0]].append(row)
        for key, rows in versions.items():
            lost = sorted(c for t, c, target in REFERENCES if t == name and getattr(rows[0], c) is not None and getattr(rows[0], c) not in loaded[target])
            different = len(set(rows))
            status = "conflict" if different > 1 else "orphan" if lost else "loaded"
            expected.append((name, key, len(rows), different, status, lost if status == "orphan" else []))
        loaded[name] = {e[1] for e in expected if e[0] == name and e[4] == "loaded"}
    got = queries.repair_operational_load(spark, f"{data_root}/{folder}").collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_trend_of_predictions(spark):
    rows = [(1, c, 100.0 - 2 * c) for c in range(5)] + [(2, c, 50.0 - c) for c in range(3)] + [(3, 7, 1.0)]
    last = spark.createDataFrame([(u, 9) for u in range(1, 5)], "unit_id long, last_cycle long")
    out = {r["unit_id"]: r for r in modeling.prediction_trend(spark.createDataFrame(rows, "unit_id long, time_in_cycles long, prediction double"), last).collect()}
    assert out[1]["cycles"] == list(range(5)) and out[1]["slope"] == pytest.approx(-2) and out[1]["faster_than_fleet"]
    assert out[2]["slope"] == pytest.approx(-1) and out[2]["faster_than_fleet"] is False
    assert (out[3]["slope"], out[3]["faster_than_fleet"], out[4]["cycles"]) == (None, None, []) and out[4]["fleet_slope"] == pytest.approx(-1.5)


def test_held_out_units_are_a_fifth_rounded_up(spark):
    for count, wanted in ((0, 0), (1, 1), (10, 2), (11, 3)):
        units = spark.range(count).withColumnRenamed("id", "unit_id")
        chosen = {r[0] for r in modeling.hold_out_units(units.repartition(3)).where("held_out").collect()}
        assert len(chosen) == wanted and chosen == {r[0] for r in modeling.hold_out_units(units.orderBy(F.desc("unit_id"))).where("held_out").collect()}
