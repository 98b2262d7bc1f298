"""Monitoring rules as native column predicates.

A rule names a column and either an exact value or an inclusive range. A
reading violates a rule unless it is present (not null, not NaN) and
satisfies it. Rules whose column is absent from a frame are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetspark.schemas import ALERT_RULES


def _fmt(value: float) -> str:
    return repr(float(value)).rstrip("0").rstrip(".") if "e" not in repr(float(value)) else repr(value)


def rule_ok(column: str, expected, tolerance: float = 0.0) -> Column:
    """True when the reading satisfies the rule; false when missing or off."""
    c = F.col(column)
    present = c.isNotNull() & ~F.isnan(c)
    if isinstance(expected, tuple):
        lo, hi = expected
        ok = (c >= F.lit(lo) - tolerance) & (c <= F.lit(hi) + tolerance)
    elif tolerance:
        ok = F.abs(c - F.lit(float(expected))) <= tolerance
    else:
        ok = c == F.lit(float(expected))
    return present & ok


def rule_violated(column: str, expected, tolerance: float = 0.0) -> Column:
    return ~F.coalesce(rule_ok(column, expected, tolerance), F.lit(False))


def expected_text(expected) -> str:
    if isinstance(expected, tuple):
        return f"{_fmt(expected[0])} to {_fmt(expected[1])}"
    return _fmt(expected)


def applicable_rules(columns, rules=None):
    rules = ALERT_RULES if rules is None else rules
    present = set(columns)
    return [(c, e) for c, e in rules if c in present]


def reading_text(column: str) -> Column:
    """A reading as plain decimal text ('null' and 'NaN' for missing values)."""
    c = F.col(column)
    plain = F.regexp_replace(F.regexp_replace(F.format_number(c, 6), ",", ""), r"\.?0+$", "")
    return (F.when(c.isNull(), F.lit("null"))
            .when(F.isnan(c), F.lit("NaN"))
            .otherwise(F.when(plain == "-0", F.lit("0")).otherwise(plain)))


def violation_structs(columns, rules=None, tolerance: float = 0.0, message=None) -> Column:
    """Array of structs (sensor, reading[, message]) for the violated rules, in rule order."""
    items = []
    for column, expected in applicable_rules(columns, rules):
        fields = [F.lit(column).alias("sensor"), F.col(column).cast("double").alias("reading")]
        if message is not None:
            fields.append(message(column, expected).alias("message"))
        items.append(F.when(rule_violated(column, expected, tolerance), F.struct(*fields)))
    if not items:
        return F.array()
    return F.array_compact(F.array(*items))


def violation_count(columns, rules=None, tolerance: float = 0.0) -> Column:
    """Number of rules the reading violates."""
    terms = [rule_violated(c, e, tolerance).cast("int") for c, e in applicable_rules(columns, rules)]
    total = F.lit(0)
    for t in terms:
        total = total + t
    return total
