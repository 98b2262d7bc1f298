"""Quality checks, keyed loads, ingest and streams: round trips, restarts and replays."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from fleetspark.operators import changes, operational, quality
from fleetspark.schemas import READING_COLUMNS, REDUCED_SCHEMA, REDUCED_VALUE_COLUMNS
from fleetspark.sources import ingest, sinks
from fleetspark.streaming.latest import stream_latest_per_unit
from fleetspark.streaming.merge import read_target, stream_merge
from fleetspark.streaming.messages import land_messages, message_stream

CHECKED = dt.datetime(2025, 1, 6, 12, 0, 0)


def test_quality_findings(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", dt.date(2024, 1, 2)), (1, "a", dt.date(2024, 1, 2)), (2, None, None),
                                (None, "c", None)], "id bigint, name string, d date")
    findings = quality.quality_findings({"t": df}, CHECKED)
    log = quality.append_issues(spark, findings, str(tmp_path / "log"))
    rows = log.collect()
    missing = {r["column_name"]: r["issue_details"] for r in rows if r["issue_type"] == "missing_values"}
    assert missing == {"id": "1", "name": "1", "d": "2"}
    dups = [json.loads(r["issue_details"]) for r in rows if r["issue_type"] == "duplicate_rows"]
    assert dups == [{"id": 1, "name": "a", "d": "2024-01-02"}] * 2
    assert all(r["checked_at"] == CHECKED for r in rows)
    assert len({r["id"] for r in rows}) == len(rows)
    again = quality.append_issues(spark, findings, str(tmp_path / "log"))
    assert again.count() == 2 * len(rows)


def test_ordered_load_stops_at_first_failure(spark, tmp_path):
    good = spark.createDataFrame([(1, "x"), (2, "y")], "k bigint, v string")
    dup = spark.createDataFrame([(1, "x"), (1, "x")], "k bigint, v string")
    store = str(tmp_path / "store")
    result = quality.load_tables(spark, [("a", good), ("b", dup), ("c", good)], store)
    assert [(r["table_name"], r["status"], r["rows_loaded"]) for r in result.collect()] == [
        ("a", "loaded", 2), ("b", "failed", 0), ("c", "not_run", 0)]
    second = quality.load_tables(spark, [("a", good)], store)
    assert second.first()["status"] == "failed"
    assert spark.read.parquet(store + "/a").count() == 2


def test_archive_cutoff_and_empty_export(spark, tmp_path):
    df = spark.createDataFrame([(1, dt.date(2024, 1, 6)), (2, dt.date(2024, 1, 7)), (3, None)],
                               "maintenance_id bigint, date date")
    kept = operational.archive_older_than(df, dt.datetime(2025, 1, 6, 12, 0))
    assert [r[0] for r in kept.collect()] == [1]
    out = str(tmp_path / "empty")
    sinks.write_csv(df.where("false"), out)
    header = [line for f in os.listdir(out) if f.endswith(".csv") for line in open(os.path.join(out, f))]
    assert header == ["maintenance_id,date\n"]


def _reading_line(unit, cycle, t2=518.67):
    values = [unit, cycle, 0.0, 0.0, 100.0, t2] + [1.0] * 20
    return " ".join(str(v) for v in values)


def test_landing_restart_adds_nothing(spark, tmp_path):
    src = str(tmp_path / "msgs")
    spark.createDataFrame([(_reading_line(1, c),) for c in range(1, 6)] + [("",), ("# x",)], "value string") \
        .write.parquet(src)
    schema = spark.read.parquet(src).schema
    out, ck = str(tmp_path / "landed"), str(tmp_path / "ck")
    for _ in range(2):
        q = land_messages(message_stream(spark, "parquet", {}, src, schema), out, ck, batch_size=2,
                          available_now=True)
        q.awaitTermination()
    landed = spark.read.option("header", True).schema(", ".join(
        f"{c} {'bigint' if i < 2 else 'double'}" for i, c in enumerate(READING_COLUMNS))).csv(out)
    assert landed.count() == 5
    assert max(sum(1 for _ in open(os.path.join(out, f))) for f in os.listdir(out) if f.endswith(".csv")) <= 3


CHANGE_SCHEMA = ("change_seq bigint, action string, unit_id bigint, time_in_cycles bigint, "
                 + ", ".join(f"{c} double" for c in REDUCED_VALUE_COLUMNS) + ", committed_at timestamp")


def _chg(seq, action, cycle, value):
    return (seq, action, 1, cycle, value, *([0.0] * (len(REDUCED_VALUE_COLUMNS) - 1)), dt.datetime(2024, 1, 1))


def test_stream_merge_late_changes_and_restart(spark, tmp_path):
    src = str(tmp_path / "changes")
    batches = [[_chg(1, "INSERT", 1, 1.0), _chg(5, "UPDATE", 1, 5.0)],
               [_chg(3, "UPDATE", 1, 3.0), _chg(2, "INSERT", 2, 2.0)],    # seq 3 arrives after seq 5
               [_chg(6, "DELETE", 2, None), _chg(6, "DELETE", 2, None)]]   # delivered twice
    work = str(tmp_path / "work")
    schema = None
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, CHANGE_SCHEMA).write.parquet(f"{src}/part{i}")
        schema = spark.read.parquet(f"{src}/part{i}").schema
        q = stream_merge(spark.readStream.schema(schema).parquet(f"{src}/part*"), work + "/state",
                         work + "/store", work + "/ck", available_now=True)
        q.awaitTermination()
    target = read_target(spark, work + "/state")
    state = {r["time_in_cycles"]: r[REDUCED_VALUE_COLUMNS[0]] for r in target.collect()}
    all_rows = [r for b in batches for r in b]
    batch = changes.merge_changes(spark.createDataFrame(all_rows, CHANGE_SCHEMA))
    assert state == {r["time_in_cycles"]: r[REDUCED_VALUE_COLUMNS[0]] for r in batch.collect()} == {1: 5.0}


def test_copy_into_rules(spark, tmp_path):
    stage = str(tmp_path / "stage")
    os.makedirs(stage)
    good = spark.createDataFrame([(1, 2, 3.5), (1, 3, 4.5)], "UNIT_ID bigint, Time_In_Cycles bigint, NF double")
    good.coalesce(1).write.parquet(stage + "/a")
    bad = spark.createDataFrame([("1", "x", "2.0"), ("2", "7", "oops")], "unit_id string, time_in_cycles string, nf string")
    bad.coalesce(1).write.parquet(stage + "/b")
    for sub in ("a", "b"):
        for f in os.listdir(f"{stage}/{sub}"):
            if f.endswith(".parquet"):
                os.rename(f"{stage}/{sub}/{f}", f"{stage}/{sub}.parquet")
    landing, ledger = str(tmp_path / "landing"), str(tmp_path / "ledger")
    first = ingest.copy_into(spark, stage, "*.parquet", REDUCED_SCHEMA, landing, ledger, "landing")
    second = ingest.copy_into(spark, stage, "*.parquet", REDUCED_SCHEMA, landing, ledger, "landing")
    assert second.count() == 0
    stats = {os.path.basename(r["file_path"]): (r["row_count"], r["error_count"]) for r in first.collect()}
    assert stats == {"a.parquet": (2, 0), "b.parquet": (0, 2)}
    rows = ingest.read_landing(spark, landing, ledger, REDUCED_SCHEMA).collect()
    assert sorted((r["unit_id"], r["time_in_cycles"], r["nf"], r["t24"]) for r in rows) == [
        (1, 2, 3.5, None), (1, 3, 4.5, None)]
    history = ingest.load_history(ingest.read_ledger(spark, ledger), "landing", 2, dt.datetime.now())
    assert history.count() == 2


def test_file_jobs_round_trip(spark, tmp_path):
    from fleetspark.plans import jobs
    from fleetspark.sources.readers import read_truth
    clean = ("{u} {c} 0.0023 0.0003 100.0 {t2} 642.58 1581.22 1398.91 14.62 21.61 554.42 2388.08 9056.40 "
             "1.3 47.23 521.79 2388.06 8130.11 8.4024 0.03 393 2388 100.0 38.81 23.3552")
    raw = tmp_path / "raw.txt"
    raw.write_text(clean.format(u=1, c=1, t2=518.67) + "  \n" + clean.format(u=1, c=2, t2=519.67) + "\n\n"
                   + clean.format(u=2, c=1, t2=518.67))
    alerts = jobs.monitor_file(spark, str(raw)).collect()
    assert [(r["unit_id"], r["time_in_cycles"], r["sensor"]) for r in alerts] == [(1, 2, "t2")]
    truth = tmp_path / "truth.txt"
    truth.write_text("112 \n98 \n69 ")
    assert sorted(tuple(r) for r in read_truth(spark, str(truth)).collect()) == [(1, 112), (2, 98), (3, 69)]


def test_csv_and_json_round_trips(spark, tmp_path):
    from fleetspark.sources.readers import read_csv_table
    src = tmp_path / "products.csv"
    # Made-up catalogue rows: a quoted comma, non-ASCII text and a trailing space.
    src.write_text('product_id,product_type,manufacturer_name,location,contact_info\n'
                   '1,Valve,"Aero, Ltd",Zürich ,x@example.test\n2,Seal,Rosçar,Leeds,\n', encoding="utf-8")
    df = read_csv_table(spark, str(src), "product_id bigint, product_type string, manufacturer_name string, "
                                         "location string, contact_info string")
    rows = sorted(df.collect())
    assert rows[0]["manufacturer_name"] == "Aero, Ltd" and rows[0]["location"] == "Zürich "
    assert rows[1]["contact_info"] is None
    out = str(tmp_path / "json")
    sinks.write_json_records(df, out)
    back = [json.loads(line) for f in sorted(os.listdir(out)) if f.endswith(".json")
            for line in open(os.path.join(out, f), encoding="utf-8")]
    assert sorted(r["product_id"] for r in back) == [1, 2]
    assert any(r["contact_info"] is None and "contact_info" in r for r in back)


def test_small_api_helpers(spark):
    from fleetspark.operators.labels import drop_constant_sensors
    from fleetspark.operators.ml import assemble_features
    from fleetspark.operators.profile import row_count, value_counts
    from fleetspark.sources.readers import read_catalog_table
    schema = ", ".join(f"{c} {'bigint' if i < 2 else 'double'}" for i, c in enumerate(READING_COLUMNS))
    df = spark.createDataFrame([tuple([1, c] + [float(c)] * 24) for c in (1, 2, 2)], schema)
    sinks.materialize(df, "readings_view", as_view=True)
    back = read_catalog_table(spark, "readings_view")
    reduced = drop_constant_sensors(back)
    assert len(reduced.columns) == 18 and "p15" not in reduced.columns
    assert row_count(reduced).first()["total_count"] == 3
    assert sorted(tuple(r) for r in value_counts(reduced, "time_in_cycles").collect()) == [(1, 1), (2, 2)]
    with_rul = reduced.withColumn("rul", F.lit(1.0))
    assembled, inputs = assemble_features(with_rul, "rul")
    assert inputs[0] == "time_in_cycles" and len(inputs) == 17
    assert len(assembled.first()["features"]) == 17


def test_stream_alerts_restart_on_tables(spark, sf001, tmp_path):
    from fleetspark.plans.streams import landed_readings
    from fleetspark.streaming.alerts import stream_alerts
    from fleetspark.streaming.messages import read_sensor_stream
    work = str(tmp_path)
    landed = landed_readings(spark, sf001, work)
    for _ in range(2):
        q = stream_alerts(read_sensor_stream(spark, landed), work + "/alerts", work + "/ck", available_now=True)
        q.awaitTermination()
    out = spark.read.parquet(work + "/alerts")
    assert out.count() == spark.read.option("header", True).csv(landed).count()
    assert "setting_3" not in out.columns and "alert_sensors" in out.columns
