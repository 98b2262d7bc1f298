"""Parse raw telemetry text lines into readings.

A line holds the 26 reading fields as decimal text separated by single spaces.
The value is trimmed of white space and rejected when empty. Fields after the
26th are ignored and missing ones are null. ``nan`` in any letter case is NaN;
any other field that is not a plain decimal (optional sign, digits, optional
point and digits) is null. A line whose unit or cycle is null is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.schemas import KEY_COLUMNS, READING_COLUMNS



def trimmed(value: Column) -> Column:
    """Strip leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(value, r"^\s+|\s+$", "")


# A field reading "nan" in any letter case.
NAN_TOKEN = r"(?i)(?<=^| )nan(?= |$)"
# A field that is neither "NaN" nor a plain decimal: optional sign, digits, optional point and digits.
BAD_TOKEN = r"(?<=^| )(?!NaN(?= |$))(?![+-]?[0-9]+(?:[.][0-9]+)?(?= |$))[^ ]+"


def normalized(trimmed_value: Column) -> Column:
    """The line with "nan" fields written as "NaN" and every other non-decimal field emptied.

    After this, each field is a plain decimal, "NaN" or empty, so a plain
    ``try_cast`` per field gives the reading (null when empty).
    """
    return F.regexp_replace(F.regexp_replace(trimmed_value, NAN_TOKEN, "NaN"), BAD_TOKEN, "")


def _double_field(field: Column) -> Column:
    return field.try_cast("double")


def _long_field(field: Column) -> Column:
    return field.try_cast("long")


def _field_exprs(parts: Column) -> list[Column]:
    out = []
    for i, name in enumerate(READING_COLUMNS):
        field = F.get(parts, i)
        expr = _long_field(field) if name in KEY_COLUMNS else _double_field(field)
        out.append(expr.alias(name))
    return out


def _reason(trimmed_value: Column, is_null: Column, parts: Column) -> Column:
    unit = _long_field(F.get(parts, 0))
    cycle = _long_field(F.get(parts, 1))
    return (F.when(is_null | (F.length(trimmed_value) == 0), F.lit("empty"))
            .when(unit.isNull() | cycle.isNull(), F.lit("bad_key")))


def _split_once(df: DataFrame, value_col: str, keep: list[str]) -> DataFrame:
    # Trim, normalise and split each line once; the field expressions read the array.
    t = trimmed(F.col(value_col))
    return df.select(*[F.col(c) for c in keep], F.col(value_col).alias("_value"), t.alias("_trimmed"),
                     F.split(normalized(t), " ").alias("_parts"))


def parse_lines(df: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Accepted lines as readings (26 columns, plus any ``keep`` columns first)."""
    keep = keep or []
    staged = _split_once(df, value_col, keep)
    fields = _field_exprs(F.col("_parts"))
    accepted = (F.col("_value").isNotNull() & (F.length("_trimmed") > 0)
                & _long_field(F.get("_parts", 0)).isNotNull() & _long_field(F.get("_parts", 1)).isNotNull())
    # A zero-or-one element array expanded by a generator: the generator reads the split array the
    # projection below computed once, instead of a pushed-down filter repeating the whole parse.
    rows = F.array_compact(F.array(F.when(accepted, F.struct(*[F.col(c) for c in keep], *fields))))
    return staged.select(F.inline(rows))


def rejected_lines(df: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Rejected lines with the untouched value and the reason."""
    keep = keep or []
    staged = _split_once(df, value_col, keep)
    reason = _reason(F.col("_trimmed"), F.col("_value").isNull(), F.col("_parts"))
    return (staged.select(*[F.col(c) for c in keep], F.col("_value").alias(value_col), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))
