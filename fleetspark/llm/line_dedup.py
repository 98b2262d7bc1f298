"""Drop lines that many documents share, such as menus, notices and footers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.rows import document_key, lower_ascii, text_or_empty, with_results
from fleetspark.session import cut_lineage

BLANKS = " \t\n\x0b\x0c\r"


def drop_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = 1, min_docs: int = 10) -> DataFrame:
    """Remove every line whose normalised form occurs in at least ``min_docs`` documents.

    A line is normalised by stripping ASCII blanks at both ends and lower-casing A-Z.
    Lines are exploded, hashed (two 64-bit hashes) and counted by distinct documents;
    only hashes and positions are shuffled for that. The positions to drop then meet
    their document once, and the stretches of lines between them are put together again.

    All columns are returned with the new text, ``n_lines`` (before dropping) and
    ``n_dropped``. Lines shorter than ``min_chars`` after normalising always stay. A null
    text counts as one empty line and comes back empty. Rows delivered twice count as one
    document and both come back; rows that share an id but not a text are two documents.
    """
    rows = docs.select(F.struct("*").alias("row"), document_key(id_col, text_col).alias("doc"))
    key = lower_ascii(F.btrim("line", F.lit(BLANKS)))
    lines = cut_lineage(
        docs.select(document_key(id_col, text_col).alias("doc"), F.posexplode(F.split(text_or_empty(text_col), "\n")).alias("pos", "line"))
        .select("doc", "pos", key.alias("key")).where(F.char_length("key") >= min_chars)
        .select("doc", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")))
    common = (lines.select("doc", "h1", "h2").distinct().groupBy("h1", "h2").count()
              .where(F.col("count") >= min_docs).select("h1", "h2"))
    dropped = (lines.join(common, ["h1", "h2"], "left_semi")
               .groupBy("doc").agg(F.sort_array(F.collect_set("pos")).alias("gone")))
    joined = (rows.join(dropped.hint("shuffle_hash"), "doc", "left")
              .withColumns({"gone": F.coalesce("gone", F.array().cast("array<int>")),
                            "lines": F.split(text_or_empty(f"row.{text_col}"), "\n")}))

    def between(i):
        """The lines after the i-th dropped one (from 1; 0: from the start) up to the next."""
        before = F.when(i == 0, -1).otherwise(F.get("gone", i - 1))
        after = F.coalesce(F.get("gone", i), F.size("lines"))
        return F.slice("lines", before + 2, after - before - 1)

    kept = F.flatten(F.transform(F.sequence(F.lit(0), F.size("gone")), between))
    return with_results(joined, "row", {
        text_col: F.when(F.size("gone") == 0, F.array_join("lines", "\n")).otherwise(F.array_join(kept, "\n")),
        "n_lines": F.size("lines").cast("long"), "n_dropped": F.size("gone").cast("long")})
