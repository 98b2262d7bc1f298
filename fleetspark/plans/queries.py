"""Named queries over a folder of fleet tables.

Each function takes a session and the folder holding the Parquet tables and
returns a DataFrame. Jobs that also write (reports, archives, stores) write
into a fresh folder of the session's shared scratch space and return what
they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.functions.columns import moment
from fleetspark.functions.parsing import parse_lines, rejected_lines
from fleetspark.operators import alerts, changes, drift, labels, operational, ordering, profile, quality, repair, spectral, survival
from fleetspark.schemas import FEATURE_COLUMNS, LOAD_ORDER, READING_COLUMNS, REDUCED_COLUMNS, REFERENCES, SIGNAL_COLUMNS
from fleetspark.session import new_workdir
from fleetspark.sources import sinks
from fleetspark.sources.tables import load

# Fixed moments used by the scheduled jobs when run as queries.
ARCHIVE_AS_OF = dt.datetime(2025, 1, 6, 12, 0, 0)
CHECKED_AT = dt.datetime(2025, 1, 6, 12, 0, 0)
FEED_SPLIT_AT = dt.datetime(2024, 1, 1, 0, 0, 0)


def _readings(spark, data_dir):
    return load(spark, data_dir, "sensor_readings")


def _open(spark, data_dir):
    return load(spark, data_dir, "sensor_readings_open")


def _reduce(df: DataFrame) -> DataFrame:
    return df.select(*REDUCED_COLUMNS)


# ---------------------------------------------------------------- labels

def rul_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.rul_labels(_readings(spark, data_dir)).select("unit_id", "time_in_cycles", "rul")


def rul_from_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    truth = load(spark, data_dir, "rul_truth")
    return labels.rul_from_truth(_open(spark, data_dir), truth).select("unit_id", "time_in_cycles", "rul")


def clipped_rul_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    out = labels.rul_from_truth(_open(spark, data_dir), load(spark, data_dir, "rul_truth"))
    return labels.clip_rul(out, 150, "rul", "rul_clipped").select("unit_id", "time_in_cycles", "rul",
                                                                    "rul_clipped")


# ---------------------------------------------------------------- windows, order, keys

def latest_reading_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at each unit's greatest cycle, joined on (unit, cycle) so the hot unit is not one task."""
    df = _reduce(_open(spark, data_dir))
    last = labels.unit_last_cycle(df).withColumnRenamed("last_cycle", "time_in_cycles")
    return df.join(last, ["unit_id", "time_in_cycles"], "inner").dropDuplicates().select(*REDUCED_COLUMNS)


def duplicate_reading_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_rows(_readings(spark, data_dir), ["unit_id", "time_in_cycles"], "group_size")


def first_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _readings(spark, data_dir)
    return ordering.ordered_slice(df, ordering.sort_columns(df, ["unit_id", "time_in_cycles"]), 100, 0)


def every_nth_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _readings(spark, data_dir)
    key = ["unit_id", "time_in_cycles"]
    return ordering.every_nth(df, ordering.sort_columns(df, key), 60, key=key)


def unit_life_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.unit_life_summary(_readings(spark, data_dir))


# ---------------------------------------------------------------- alerts

def sensor_alert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.sensor_alerts(_readings(spark, data_dir), ["unit_id", "time_in_cycles"])


def alert_counts_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.alert_counts_by_unit(_readings(spark, data_dir))


def monitor_file_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = load(spark, data_dir, "reading_lines")
    parsed = parse_lines(lines, keep=["msg_partition", "msg_offset"])
    return alerts.sensor_alerts(parsed, ["msg_partition", "msg_offset", "unit_id", "time_in_cycles"],
                                with_message=True)


def message_parse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = load(spark, data_dir, "reading_lines")
    return rejected_lines(lines, keep=["msg_partition", "msg_offset", "msg_ts"]).select(
        "msg_partition", "msg_offset", F.col("msg_ts").cast("timestamp_ntz").alias("msg_ts"), "value", "reason")


# ---------------------------------------------------------------- profiles

def sensor_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_counts(_readings(spark, data_dir), READING_COLUMNS)


def describe_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_columns(_readings(spark, data_dir), READING_COLUMNS)


def sensor_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_counts(_readings(spark, data_dir), READING_COLUMNS)


def sensor_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.histogram(_readings(spark, data_dir), SIGNAL_COLUMNS, 10)


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.boxplot_stats(_readings(spark, data_dir), SIGNAL_COLUMNS)


def approx_sensor_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_quartiles(_readings(spark, data_dir), SIGNAL_COLUMNS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    df = labels.rul_labels(_readings(spark, data_dir))
    return profile.correlation_matrix(df, REDUCED_COLUMNS + ["rul"])


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    df = labels.rul_labels(_readings(spark, data_dir))
    return profile.correlated_pairs(df, REDUCED_COLUMNS + ["rul"], 0.85)


def train_test_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.compare_profiles({"train": _readings(spark, data_dir), "test": _open(spark, data_dir)}).select(
        "column_name", "train_missing", "test_missing", "train_distinct", "test_distinct")


# ---------------------------------------------------------------- operational jobs

def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per airport and product, replacing the aggregated orders table."""
    out = new_workdir(spark, "order_totals")
    sinks.write_parquet(operational.order_totals(load(spark, data_dir, "engine_orders")), out)
    return spark.read.parquet(out)


def order_totals_named(spark: SparkSession, data_dir: str) -> DataFrame:
    return operational.order_totals_named(load(spark, data_dir, "engine_orders"),
                                          load(spark, data_dir, "airports"), load(spark, data_dir, "products"))


def maintenance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report, exported as headered CSV and read back."""
    out = new_workdir(spark, "maintenance_report")
    report = operational.maintenance_report(load(spark, data_dir, "maintenance_actions"))
    sinks.write_csv(report, out)
    return sinks.read_csv_export(spark, out, report.schema)


def archive_maintenance_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions older than a year before the as-of moment, backed up as headered CSV."""
    out = new_workdir(spark, "maintenance_backup")
    actions = load(spark, data_dir, "maintenance_actions")
    sinks.write_csv(operational.archive_older_than(actions, ARCHIVE_AS_OF), out)
    return sinks.read_csv_export(spark, out, actions.schema)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    names = {t for ref in REFERENCES for t in (ref[0], ref[2])}
    tables = {t: load(spark, data_dir, t) for t in names}
    return operational.orphan_references(tables, REFERENCES)


def _operational_tables(spark, data_dir):
    return {name: load(spark, data_dir, name) for name in LOAD_ORDER}


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings of all seven tables appended to a new issue log; returns the appended rows."""
    log = new_workdir(spark, "issue_log") + "/issues"
    findings = quality.quality_findings(_operational_tables(spark, data_dir), CHECKED_AT)
    logged = quality.append_issues(spark, findings, log)
    return logged.select("table_name", "column_name", "issue_type", "issue_details", "checked_at")


def load_operational_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the seven tables in order into an empty store."""
    store = new_workdir(spark, "operational_store")
    tables = [(name, load(spark, data_dir, name)) for name in LOAD_ORDER]
    return quality.load_tables(spark, tables, store)


# ---------------------------------------------------------------- changes


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    log = load(spark, data_dir, "reading_changes")
    before = changes.merge_changes(log.where(F.col("committed_at") < moment(FEED_SPLIT_AT)))
    after = changes.merge_changes(log)
    return changes.change_feed(before, after)


def landing_target_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = _readings(spark, data_dir).agg(F.count("*").alias("total_count"))
    target = changes.merge_changes(load(spark, data_dir, "reading_changes")).agg(F.count("*").alias("total_count"))
    return (landing.select(F.lit("landing").alias("table_name"), "total_count")
            .unionByName(target.select(F.lit("target").alias("table_name"), "total_count")))


def batch_reduce_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw readings in the catalog, reduce them and store Parquet."""
    from fleetspark.plans import jobs
    return jobs.batch_reduce(spark, load(spark, data_dir, "sensor_readings"), new_workdir(spark, "reduced"))


# ---------------------------------------------------------------- spectra

def principal_reconstruction(spark: SparkSession, data_dir: str) -> DataFrame:
    return spectral.principal_reconstruction(_readings(spark, data_dir), SIGNAL_COLUMNS)


def latest_denoised_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spectral.principal_reconstruction(_open(spark, data_dir), SIGNAL_COLUMNS, only_last=True)


def peak_reconstruction(spark: SparkSession, data_dir: str) -> DataFrame:
    return spectral.peak_reconstruction(_readings(spark, data_dir), SIGNAL_COLUMNS)


def magnitude_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    return spectral.magnitude_spectrum(_readings(spark, data_dir), SIGNAL_COLUMNS)


def spectrum_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return spectral.spectrum_peaks(_readings(spark, data_dir), SIGNAL_COLUMNS)


def principal_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return spectral.principal_frequencies(_readings(spark, data_dir), SIGNAL_COLUMNS)


def reconstruct_sensor_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    spectral.register_sql_functions(spark)
    return spectral.reconstructed_arrays(_readings(spark, data_dir), SIGNAL_COLUMNS)


def engine_service_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return operational.engine_service_history(load(spark, data_dir, "maintenance_actions"),
                                              load(spark, data_dir, "engine_orders"), load(spark, data_dir, "shipments"))


def technician_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    return operational.technician_workload(load(spark, data_dir, "maintenance_actions"))


def order_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    return operational.order_fulfilment(load(spark, data_dir, "engine_orders"), load(spark, data_dir, "shipments"))


# ---------------------------------------------------------------- outlook and repair

def fleet_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of engines that survive past each cycle."""
    return survival.survival_curve(survival.unit_lives(_readings(spark, data_dir), _open(spark, data_dir)))


def live_sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of each model feature's distribution in live telemetry from that in the training readings."""
    live = parse_lines(load(spark, data_dir, "reading_lines"))
    return drift.distribution_distance(_readings(spark, data_dir), live, FEATURE_COLUMNS, ("train", "live"))


def repair_operational_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load what keeps keys and references intact, put the rest aside, and report the fate of every key."""
    tables = {name: load(spark, data_dir, name) for name in LOAD_ORDER}
    return repair.repair_load(tables, REFERENCES, new_workdir(spark, "repaired"))
