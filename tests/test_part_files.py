"""Tables stored as folders of part files, ingest that loads each file once, and given moments."""

import os
import subprocess
import sys

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetspark.plans import streams
from fleetspark.schemas import REDUCED_SCHEMA
from fleetspark.sources import ingest

TABLES = ("reading_lines", "reading_changes", "sensor_readings")


@pytest.fixture(scope="module")
def parts(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in TABLES:
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("query", ["land_messages", "stream_sensor_alerts", "stream_alert_counts", "stream_latest_per_unit",
                                   "stream_merge_changes", "copy_into_landing", "auto_ingest_readings"])
def test_part_files_give_the_rows_of_a_single_file(spark, sf0001, parts, query):
    run = getattr(streams, query)
    single, several = (sorted(map(str, run(spark, where).collect())) for where in (sf0001, parts))
    assert single and single == several


def test_load_history_names_every_part_file(spark, parts):
    assert streams.load_history(spark, parts).count() == 3


@pytest.fixture
def stage(spark, tmp_path):
    folder = str(tmp_path / "stage")
    rows = spark.createDataFrame([(1, k, 1.0) for k in range(1, 7)], "unit_id long, time_in_cycles long, nf double")
    rows.repartition(3).write.parquet(folder)
    return folder, rows.schema, (str(tmp_path / "landing"), str(tmp_path / "ledger"), "landing")


def stream(spark, stage, checkpoint):
    folder, _, (landing, ledger, table) = stage
    ingest.auto_ingest(spark, folder, "*.parquet", REDUCED_SCHEMA, landing, ledger, table, str(checkpoint),
                       available_now=True).awaitTermination()
    return ingest.read_landing(spark, landing, ledger, REDUCED_SCHEMA).count()


def test_files_are_loaded_once_by_bulk_load_and_streams_together(spark, stage, tmp_path):
    folder, _, target = stage
    ingest.copy_into(spark, folder, "*.parquet", REDUCED_SCHEMA, *target)
    assert stream(spark, stage, tmp_path / "a" / "job") == 6
    spark.createDataFrame([(2, 1, 1.0)], stage[1]).write.mode("append").parquet(folder)
    assert stream(spark, stage, tmp_path / "b" / "job") == 7
    assert stream(spark, stage, tmp_path / "a" / "job") == 7


def test_a_load_that_stops_before_its_ledger_entry_is_redone(spark, stage, tmp_path, monkeypatch):
    def stopped(_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(ingest, "moment", stopped)  # the first thing that only the ledger entry needs
    with pytest.raises(Exception, match="stopped"):
        stream(spark, stage, tmp_path / "job")
    monkeypatch.undo()
    assert len(os.listdir(stage[2][0])) == 1 and not os.path.exists(stage[2][1])
    assert stream(spark, stage, tmp_path / "job") == 6


def test_an_unreadable_file_is_recorded_as_failed_and_tried_again(spark, stage):
    folder, schema, target = stage
    with open(f"{folder}/broken.parquet", "w") as f:
        f.write("made up for the test: not a Parquet file")
    for _ in range(2):
        entries = ingest.copy_into(spark, folder, "*.parquet", REDUCED_SCHEMA, *target).collect()
        assert [(r["status"], r["error_count"]) for r in entries if r["file_path"].endswith("broken.parquet")] == [("FAILED", 1)]
    assert ingest.read_landing(spark, target[0], target[1], REDUCED_SCHEMA).count() == 6


def test_a_half_damaged_file_is_not_loaded_until_it_is_mended(spark, tmp_path):
    stage, (landing, ledger) = tmp_path / "stage", (str(tmp_path / n) for n in ("landing", "ledger"))
    rows = pa.table({"UNIT_ID": np.arange(40_000), "nf": np.random.RandomState(1).rand(40_000)})
    stage.mkdir()
    pq.write_table(rows, stage / "whole.parquet")
    pq.write_table(rows.rename_columns(["unit_id", "nf"]), stage / "half file.parquet", row_group_size=10_000)
    pq.write_table(rows.slice(0, 0), stage / "empty.parquet")
    good = (stage / "half file.parquet").read_bytes()
    place = pq.read_metadata(stage / "half file.parquet").row_group(2).column(0).dictionary_page_offset
    (stage / "half file.parquet").write_bytes(good[:place] + b"?" * 50_000 + good[place + 50_000 :])  # damaged for the test
    load = lambda: {os.path.basename(r["file_path"]): tuple(r)[3:6] for r in ingest.copy_into(
        spark, str(stage), "*.parquet", REDUCED_SCHEMA, landing, ledger, "landing").collect()}
    assert load() == {"whole.parquet": (40_000, 0, "LOADED"), "half%20file.parquet": (0, 40_000, "FAILED"), "empty.parquet": (0, 0, "NO_ROWS")}
    assert ingest.read_landing(spark, landing, ledger, REDUCED_SCHEMA).count() == 40_000
    (stage / "half file.parquet").write_bytes(good)
    assert load() == {"half%20file.parquet": (40_000, 0, "LOADED")} and load() == {}
    assert ingest.read_landing(spark, landing, ledger, REDUCED_SCHEMA).where("nf is not null").count() == 80_000


def test_a_stream_records_unreadable_files_and_tries_them_again(spark, stage, tmp_path):
    folder, schema, (_, ledger, _) = stage
    with open(f"{folder}/broken.parquet", "w") as f:
        f.write("made up for the test: not a Parquet file")
    assert stream(spark, stage, tmp_path / "job") == 6
    failed = ingest.read_ledger(spark, ledger).where("status = 'FAILED'")
    assert failed.count() == 1
    spark.createDataFrame([(3, 1, 1.0)], schema).write.mode("append").parquet(folder)
    assert stream(spark, stage, tmp_path / "job") == 7
    assert failed.count() == 1 and ingest.read_ledger(spark, ledger).where("status = 'FAILED'").count() == 2


def test_a_given_moment_does_not_depend_on_the_machine_zone(tmp_path):
    code = ("import datetime as dt; from fleetspark.session import build_session; from fleetspark.functions.columns import moment; "
            "s = build_session('local[1]', driver_memory='1g'); print('AT', s.range(1).select(moment(dt.datetime(2025, 1, 6, 12)).cast('string')).first()[0])")
    out = subprocess.run([sys.executable, "-c", code], env=os.environ | {"TZ": "Pacific/Auckland", "PYTHONPATH": os.pathsep.join(sys.path)},
                         capture_output=True, text=True, cwd=tmp_path)
    assert "AT 2025-01-06 12:00:00" in out.stdout, out.stderr[-500:]
