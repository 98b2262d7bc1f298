"""Small column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c, dtype: DataType | None = None) -> Column:
    """True when the value is null or, for floating columns, NaN."""
    column = col_of(c)
    if dtype is not None and not isinstance(dtype, (DoubleType, FloatType)):
        return column.isNull()
    return column.isNull() | F.isnan(column)


def missing_expr(df, name: str) -> Column:
    return is_missing(name, df.schema[name].dataType)


def present(c) -> Column:
    """The value, or null when it is NaN, so aggregates skip it like a null."""
    column = col_of(c)
    return F.when(~F.isnan(column), column)


def lower_columns(df):
    """Lower-case every column name (names from different sources vary in case)."""
    return df.toDF(*[c.lower() for c in df.columns])


def moment(value) -> Column:
    """A given date and time as written, whatever time zones the machine and the session have."""
    return F.lit(str(value)).cast("timestamp_ntz")
