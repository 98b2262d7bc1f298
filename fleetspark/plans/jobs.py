"""End-to-end batch jobs: catalog to reduced Parquet, keyed loads, scoring files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetspark.schemas import REDUCED_COLUMNS
from fleetspark.session import cut_lineage
from fleetspark.sources import sinks
from fleetspark.sources.readers import read_catalog_table


def batch_reduce(spark: SparkSession, raw: DataFrame, path: str, table: str = "sensor_readings_raw") -> DataFrame:
    """Catalogue the raw readings, read them back by name, keep the 18 reduced columns, write Parquet."""
    raw.createOrReplaceTempView(table)
    reduced = read_catalog_table(spark, table).select(*REDUCED_COLUMNS)
    sinks.write_parquet(reduced, path)
    return spark.read.parquet(path)


def predict_readings(spark: SparkSession, lines: DataFrame, model_path: str, out_path: str) -> DataFrame:
    """Parse raw telemetry lines, reduce, denoise per unit and score every (unit, cycle).

    Rejected lines are skipped. The prediction is rounded half to even and
    not clamped; null when a feature is missing. Written as JSON records.
    """

    from fleetspark.functions.parsing import parse_lines
    from fleetspark.operators import ml, models
    from fleetspark.plans.modeling import per_cycle_features

    model = models.load_model(model_path)
    features = models.model_features(model)
    # Both are read more than once, and parsing and denoising cost more than storing.
    readings = cut_lineage(parse_lines(lines).select(*REDUCED_COLUMNS))
    feats = cut_lineage(per_cycle_features(readings))
    complete = ml.complete_rows(feats, features)
    scored = models.score_rul(model, complete).select("unit_id", "time_in_cycles", "rul")
    out = (feats.select("unit_id", "time_in_cycles").join(scored, ["unit_id", "time_in_cycles"], "left"))
    sinks.write_json_records(out, out_path)
    return spark.read.schema("unit_id bigint, time_in_cycles bigint, rul bigint").json(out_path)


def predict_latest(spark: SparkSession, changes: DataFrame, model_path: str, work: str) -> DataFrame:
    """Merge the change log, store the denoised target, and score each unit's newest reading."""
    from fleetspark.operators import labels, ml, models, spectral
    from fleetspark.operators.changes import merge_changes
    from fleetspark.schemas import SIGNAL_COLUMNS

    model = models.load_model(model_path)
    features = models.model_features(model)
    target = cut_lineage(merge_changes(changes))
    denoised = spectral.principal_reconstruction(target, SIGNAL_COLUMNS, per_cycle=False)
    sinks.write_parquet(denoised, f"{work}/denoised_target")
    stored = spark.read.parquet(f"{work}/denoised_target")
    last = labels.unit_last_cycle(stored).withColumnRenamed("last_cycle", "time_in_cycles")
    newest = stored.join(last, ["unit_id", "time_in_cycles"], "inner")
    scored = models.score_rul(model, ml.complete_rows(newest, features)).select("unit_id", "time_in_cycles", "rul")
    out = newest.select("unit_id", "time_in_cycles").join(scored, ["unit_id", "time_in_cycles"], "left")
    sinks.write_json_records(out, f"{work}/predictions")
    return spark.read.schema("unit_id bigint, time_in_cycles bigint, rul bigint").json(f"{work}/predictions")


def monitor_file(spark: SparkSession, path: str, rules=None) -> DataFrame:
    """Every rule violation in a raw telemetry text file; no rows means no deviation."""
    from fleetspark.operators.alerts import sensor_alerts
    from fleetspark.sources.readers import read_sensor_text
    return sensor_alerts(read_sensor_text(spark, path), ["unit_id", "time_in_cycles"], rules, with_message=True)


def predict_file(spark: SparkSession, path: str, model_path: str, out_path: str) -> DataFrame:
    """Predict remaining life for every (unit, cycle) of a raw telemetry text file; JSON records out."""
    return predict_readings(spark, spark.read.text(path), model_path, out_path)


def train_rul_model(raw: DataFrame, path: str, clip: int | None = None, preset: str = "saved",
                    features: list[str] | None = None):
    """Reduce, label and denoise run-to-failure readings, train boosted trees and save the pipeline.

    ``raw`` holds the reading columns; per-cycle rows get their remaining life
    (optionally capped at ``clip``) and the 14 principal reconstructions, and
    the model is trained on the 31 features (or ``features``). The saved
    pipeline stores its feature list. Returns (model, training rows).
    """
    from fleetspark.operators import labels, ml, models
    from fleetspark.plans.modeling import MODEL_FEATURES, per_cycle_features

    features = features or MODEL_FEATURES
    rows = labels.rul_labels(per_cycle_features(labels.drop_constant_sensors(raw)))
    if clip is not None:
        rows = labels.clip_rul(rows, clip)
    rows = ml.complete_rows(rows, features)
    model = models.fit_boosted_trees(rows, features, "rul", 42, preset=preset)
    models.save_model(model, path)
    return model, rows
