"""The live fleet job: stores that commit together, restarts, and late messages."""

import os

import pytest
from pyspark.sql import functions as F

from fleetspark.functions.parsing import parse_lines
from fleetspark.operators.alerts import alert_rows_per_unit
from fleetspark.plans import queries
from fleetspark.schemas import REDUCED_COLUMNS
from fleetspark.streaming import fleet, joint
from fleetspark.streaming.messages import message_stream


def last_phi(readings):
    """Stands for the model: needs a unit's whole series, as a real prediction does."""
    return readings.groupBy("unit_id").agg(
        (F.count_distinct("time_in_cycles") * 1000 + F.max_by(F.coalesce("t24", F.lit(0.0)), "time_in_cycles")).cast("long").alias("rul"))


@pytest.fixture(scope="module")
def lines(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("lines"))
    table = spark.read.parquet(f"{sf0001}/reading_lines.parquet")
    table.repartition(3, F.rand(1)).write.parquet(f"{folder}/log")  # units are spread over files, cycles out of order
    return f"{folder}/log", table


def run(spark, lines, work):
    stream = message_stream(spark, "parquet", {"maxFilesPerTrigger": 1}, lines[0], lines[1].schema)
    fleet.follow_fleet(stream, last_phi, f"{work}/stores", f"{work}/checkpoint", available_now=True).awaitTermination()


def check(spark, lines, work):
    readings = parse_lines(lines[1])
    expected = (readings.groupBy("unit_id").agg(F.count("*").alias("readings"), F.max("time_in_cycles").alias("last_cycle"))
                .join(alert_rows_per_unit(readings), "unit_id").join(last_phi(readings), "unit_id"))
    state = fleet.fleet_state(spark, f"{work}/stores")
    same = ("unit_id", "readings", "alert_rows", "last_cycle")
    assert sorted(map(tuple, state.select(*same).collect())) == sorted(map(tuple, expected.select(*same).collect()))
    cycles = {r["unit_id"]: r[1] for r in readings.groupBy("unit_id").agg(F.count_distinct("time_in_cycles")).collect()}
    assert {r["unit_id"]: r["rul"] // 1000 for r in state.collect()} == cycles
    landed = fleet.landed_readings(spark, f"{work}/stores")
    assert landed.exceptAll(readings).count() == 0 and landed.count() == readings.count()
    stores = fleet.fleet_stores(spark, f"{work}/stores")
    assert len(stores.commits()) == 3
    assert stores.read("reduced", readings.select(*REDUCED_COLUMNS).schema).count() == readings.count()


def test_state_of_all_units_over_several_batches(spark, lines, tmp_path):
    run(spark, lines, tmp_path)
    check(spark, lines, tmp_path)
    run(spark, lines, tmp_path)
    check(spark, lines, tmp_path)


@pytest.mark.parametrize("store", ["alerts", "forecasts"])
def test_a_stop_between_two_stores_loses_and_repeats_nothing(spark, lines, tmp_path, monkeypatch, store):
    write, seen = joint.JointStores.write, []

    def stopping(self, attempt, name, rows):
        seen.append(name)
        if name == store and seen.count(name) == 2:
            raise RuntimeError("stopped")
        write(self, attempt, name, rows)

    monkeypatch.setattr(joint.JointStores, "write", stopping)
    with pytest.raises(Exception, match="stopped"):
        run(spark, lines, tmp_path)
    assert len(os.listdir(tmp_path / "stores" / "landed")) == 2
    assert len(fleet.fleet_stores(spark, f"{tmp_path}/stores").commits()) == 1
    monkeypatch.undo()
    run(spark, lines, tmp_path)
    check(spark, lines, tmp_path)


def test_readings_that_differ_only_in_a_dropped_column_are_one(spark, sf0001, tmp_path):
    rows = spark.read.parquet(f"{sf0001}/sensor_readings_open.parquet").limit(1)
    rows.union(rows.withColumn("p2", F.lit(99.0))).union(rows.withColumn("nf", F.lit(1.0))).write.parquet(f"{tmp_path}/sensor_readings_open.parquet")
    assert queries.latest_reading_per_unit(spark, str(tmp_path)).count() == 2
