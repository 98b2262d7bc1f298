"""Rule-based sensor alerts, evaluated natively (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.rules import (applicable_rules, expected_text, reading_text,
                                        rule_violated, violation_structs)


def default_message(column: str, expected) -> Column:
    """'ALERT: engine <unit> sensor <col> read <value>, expected <value or range>'."""
    kind = "outside range" if isinstance(expected, tuple) else "deviates from"
    return F.format_string(f"ALERT: engine %d sensor {column} read %s, {kind} {expected_text(expected)}",
                           F.col("unit_id"), reading_text(column))


def sensor_alerts(df: DataFrame, keys: list[str], rules=None, tolerance: float = 0.0,
                  with_message: bool = False) -> DataFrame:
    """One row per (reading, violated rule): keys, sensor, reading[, message].

    Repeated input rows give repeated output rows; a clean reading gives none.
    """
    violations = violation_structs(df.columns, rules, tolerance,
                                   default_message if with_message else None)
    return df.select(*keys, F.inline(violations))


def stream_alert_text(column: str, expected) -> Column:
    wording = "out of range" if isinstance(expected, tuple) else "deviation detected"
    return F.format_string(f"Alert: {column} {wording} (%s) for Engine %d",
                           reading_text(column), F.col("unit_id"))


def alert_summary(df: DataFrame, rules=None, tolerance: float = 0.0) -> DataFrame:
    """Adds ``alert_sensors`` (violated columns, rule order) and ``alerts`` (joined texts).

    Rules whose column is absent are skipped. Both are empty when clean.
    """
    rules = applicable_rules(df.columns, rules)
    sensors = F.array_compact(F.array(*[F.when(rule_violated(c, e, tolerance), F.lit(c))
                                        for c, e in rules])) if rules else F.array().cast("array<string>")
    texts = [F.when(rule_violated(c, e, tolerance), stream_alert_text(c, e)) for c, e in rules]
    alerts = F.concat_ws(", ", *texts) if texts else F.lit("")
    return df.withColumn("alert_sensors", sensors).withColumn("alerts", alerts)


def alert_counts_by_unit(df: DataFrame, rules=None, unit: str = "unit_id",
                         cycle: str = "time_in_cycles") -> DataFrame:
    """Per (unit, sensor) with a violation: count, first and last cycle, and the unit's rows.

    Both aggregates are partial before the shuffle; the unit row count is a
    second grouped aggregate joined on unit (small per-unit table).
    """
    violations = sensor_alerts(df, [unit, cycle], rules)
    counts = (violations.groupBy(unit, "sensor")
              .agg(F.count("*").alias("alert_count"), F.min(cycle).alias("first_cycle"),
                   F.max(cycle).alias("last_cycle")))
    unit_rows = df.groupBy(unit).agg(F.count("*").alias("unit_rows"))
    return counts.join(unit_rows, unit, "inner").select(
        unit, "sensor", "alert_count", "first_cycle", "last_cycle", "unit_rows")


def alert_rows_per_unit(df: DataFrame, rules=None, unit: str = "unit_id") -> DataFrame:
    """Per unit: the number of rows breaking at least one rule (zero included)."""
    from fleetspark.functions.rules import violation_count
    return df.groupBy(unit).agg(
        F.count_if(violation_count(df.columns, rules) > 0).alias("alert_rows"))
