"""Column expressions: parsing, rules, inverse normal; scalar distribution tails."""

import math
import statistics

import pytest
from pyspark.sql import functions as F

from fleetspark.functions.distributions import chi2_sf, f_sf
from fleetspark.functions.normal import norm_ppf
from fleetspark.functions.parsing import parse_lines, rejected_lines
from fleetspark.operators.alerts import alert_summary, sensor_alerts
from fleetspark.schemas import READING_COLUMNS

CLEAN = ("1 31 0.0023 0.0003 100.0 518.67 642.58 1581.22 1398.91 14.62 21.61 554.42 2388.08 9056.40 "
         "1.3 47.23 521.79 2388.06 8130.11 8.4024 0.03 393 2388 100.0 38.81 23.3552")


def test_norm_ppf_matches_stdlib(spark):
    ps = [1e-10, 1e-5, 0.01, 0.1, 0.3, 0.5, 0.7, 0.9, 0.975, 0.999, 1 - 1e-9]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r[0] for r in df.select(norm_ppf(F.col("p"))).collect()]
    for p, g in zip(ps, got):
        assert g == pytest.approx(statistics.NormalDist().inv_cdf(p), rel=1e-12, abs=1e-12)


def test_norm_ppf_out_of_range_is_null(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (None,)], "p double")
    assert [r[0] for r in df.select(norm_ppf(F.col("p"))).collect()] == [None, None, None]


def test_distribution_tails():
    # Chi-squared with 2 degrees of freedom has survival exp(-x/2).
    assert chi2_sf(3.0, 2) == pytest.approx(math.exp(-1.5), rel=1e-12)
    assert chi2_sf(0.0, 5) == 1.0
    # F(1, d) at t^2 equals the two-sided t tail; F(2, 2) survival is 1/(1+f).
    assert f_sf(3.0, 2, 2) == pytest.approx(1 / 4, rel=1e-10)
    assert chi2_sf(18.307038, 10) == pytest.approx(0.05, rel=1e-5)


def test_parse_lines_rules(spark):
    lines = [
        (CLEAN,),
        ("  " + CLEAN + "  ",),                   # padded, two empty trailing fields
        (CLEAN.replace("642.58", "nan"),),        # NaN in any case
        (CLEAN.replace("642.58", "NaN"),),
        (CLEAN.replace("642.58", "1.2.3"),),      # junk field -> null
        (CLEAN.replace("642.58", "ERR"),),
        ("7 12",),                                # truncated: keys only
        ("",), ("   ",), ("# comment",), ("unit_id time_in_cycles",),
    ]
    df = spark.createDataFrame(lines, "value string")
    parsed = parse_lines(df).collect()
    assert len(parsed) == 7
    assert parsed[0]["t24"] == 642.58 and parsed[0]["unit_id"] == 1 and parsed[0]["time_in_cycles"] == 31
    assert parsed[1].asDict() == parsed[0].asDict()
    assert math.isnan(parsed[2]["t24"]) and math.isnan(parsed[3]["t24"])
    assert parsed[4]["t24"] is None and parsed[5]["t24"] is None
    assert parsed[6]["unit_id"] == 7 and parsed[6]["setting_1"] is None
    reasons = sorted(r["reason"] for r in rejected_lines(df).collect())
    assert reasons == ["bad_key", "bad_key", "empty", "empty"]


def _reading(**overrides):
    values = dict(zip(READING_COLUMNS, [1, 1, 0.0, 0.0, 100.0, 518.67, 642.0, 1580.0, 1400.0, 14.62, 21.60,
                                        554.0, 2388.0, 9050.0, 1.3, 47.2, 521.0, 2388.0, 8130.0, 8.4, 0.03,
                                        392.0, 2388.0, 100.0, 38.8, 23.3]))
    values.update(overrides)
    return tuple(values[c] for c in READING_COLUMNS)


def test_rule_edges(spark):
    schema = ", ".join(f"{c} {'bigint' if i < 2 else 'double'}" for i, c in enumerate(READING_COLUMNS))
    rows = [
        _reading(time_in_cycles=1),                          # clean, p15 at the low end
        _reading(time_in_cycles=2, p15=21.61),                # high end: clean
        _reading(time_in_cycles=3, p15=21.62),                # just out of range
        _reading(time_in_cycles=4, t2=None),                  # missing violates
        _reading(time_in_cycles=5, epr=float("nan")),         # NaN violates
        _reading(time_in_cycles=6, t2=519.67, p2=11.55),      # two faults, two rows
    ]
    df = spark.createDataFrame(rows, schema)
    got = sorted((r["time_in_cycles"], r["sensor"]) for r in sensor_alerts(df, ["time_in_cycles"]).collect())
    assert got == [(3, "p15"), (4, "t2"), (5, "epr"), (6, "t2"), (6, "p2")] or got == sorted(
        [(3, "p15"), (4, "t2"), (5, "epr"), (6, "p2"), (6, "t2")])
    summary = {r["time_in_cycles"]: r for r in alert_summary(df).collect()}
    assert summary[1]["alerts"] == "" and summary[1]["alert_sensors"] == []
    assert summary[6]["alert_sensors"] == ["t2", "p2"]
    assert summary[6]["alerts"].startswith("Alert: t2 deviation detected (519.67) for Engine 1, Alert: p2")
    assert summary[3]["alerts"] == "Alert: p15 out of range (21.62) for Engine 1"


def test_alert_plan_has_no_python(spark):
    schema = ", ".join(f"{c} {'bigint' if i < 2 else 'double'}" for i, c in enumerate(READING_COLUMNS))
    df = spark.createDataFrame([_reading()], schema)
    for out in (alert_summary(df), sensor_alerts(df, ["unit_id"])):
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan


def test_plain_decimal_fields(spark):
    from fleetspark.functions.parsing import normalized
    cases = {"12": 12.0, "-3.5": -3.5, "+0.25": 0.25, "007": 7.0, "1e5": None, "5.": None, ".5": None,
             "-.5": None, "1.2.3": None, "Infinity": None, "1.0d": None, "+": None, "": None, "5-3": None,
             "NAN": "nan", "nan": "nan", "ERR": None, "-0.5": -0.5}
    df = spark.createDataFrame([(k,) for k in cases], "f string")
    parsed = normalized(F.col("f")).try_cast("double")
    got = {r["f"]: r["v"] for r in df.select("f", parsed.alias("v")).collect()}
    for k, expected in cases.items():
        if expected == "nan":
            assert got[k] != got[k], k
        else:
            assert got[k] == expected, k
