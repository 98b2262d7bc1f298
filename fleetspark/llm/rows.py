"""Row identity and column handling shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def document_key(id_col: str, text_col: str) -> Column:
    """Identity of a document: its id and a short hash of its text.

    Rows with the same id but different texts stay apart, rows delivered twice
    share a key, and a null id is a value like any other.
    """
    return F.struct(F.col(id_col).alias("id"), F.hash(F.col(text_col)).alias("text"))


def with_results(joined: DataFrame, row: str, results: dict[str, Column]) -> DataFrame:
    """Unpack the struct column ``row`` and add results; a result replaces an input column of its name."""
    kept = [f.name for f in joined.schema[row].dataType.fields if f.name.lower() not in {n.lower() for n in results}]
    return joined.select(*[F.col(row).getField(n).alias(n) for n in kept], *[c.alias(n) for n, c in results.items()])


def lower_ascii(text: Column) -> Column:
    """A-Z to a-z; every other character stays, unlike with ``lower``."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
