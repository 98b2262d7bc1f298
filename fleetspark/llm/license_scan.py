"""Find licence notices in documents by an exact set-similarity join with templates.

A text block matches a template if it contains at least a given share of the template's
words. Blocks start at any word and are twice as long as the template, so that a notice may
have words of its own in between. Template words are ordered by how often
the corpus uses them. A match must then contain one of the first, rarest few (prefix
filter), enough template words in all (length filter), and its rarest word must leave
enough words behind it in the order (positional filter).
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.llm.rows import document_key, lower_ascii, text_or_empty

#: Words are runs of ASCII letters and digits and of any other characters outside ASCII.
WORD = "[0-9A-Za-z\u0080-\U0010FFFF]"
#: Words of a text block for each word of the template it is compared with.
BLOCK_LENGTH = 2
#: Phrases that are counted where they stand word for word: (label, phrase).
PHRASES = (("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc"))
#: Notices that are recognised by most of their words: (label, notice).
NOTICES = (
    ("apache-2", "licensed under the apache license version 2.0"),
    ("cc-by-nc", "licensed under cc by nc 4.0"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("mit", "released under the mit license"),
)


def template_words(text: str) -> list[str]:
    return [w.lower() for w in re.findall(WORD + "+", text)]


def _any_word(words: list[str]) -> str:
    """Pattern of any of the words, in either case, standing alone."""
    return f"(?i)(?<!{WORD})(?:{'|'.join(map(re.escape, sorted(words)))})(?!{WORD})"


def scan_licenses(docs: DataFrame, phrases=PHRASES, notices=NOTICES, share: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence labels of every document, from exact phrases and from notices with most of their words.

    Returns per row: id, ``n_words``, ``n_base`` (places of phrases), ``first_word`` and
    ``last_word`` (smallest and largest start of one, counted from 0, else null),
    ``base_labels`` (of phrases), ``labels`` (also of blocks that hold at least ``share`` of a
    template's distinct words) and ``score``, the best share found in a block that qualifies
    (else 0). Label lists are distinct, sorted and comma-joined. A null text counts as empty.
    Repeated rows come back repeatedly. Other columns are ignored.
    """
    spark = docs.sparkSession
    templates = [(k, label, template_words(text), k < len(phrases)) for k, (label, text) in enumerate([*phrases, *notices])]
    texts = docs.select(document_key(id_col, text_col).alias("doc"), text_or_empty(text_col).alias("text"))

    vocabulary = sorted({w for _, _, words, _ in templates for w in words})
    uses = dict(texts.select(F.explode(F.regexp_extract_all("text", F.lit(_any_word(vocabulary)), F.lit(0))).alias("word"))
                .groupBy(F.lower("word").alias("word")).count().collect())
    ranked, rare = [], set()
    for number, label, words, exact in templates:
        order = sorted(set(words), key=lambda w: (uses.get(w, 0), w))
        needed = math.ceil(share * len(order) - 1e-9)
        rare.update(order[: len(order) - needed + 1])
        ranked += [(number, label, words, exact, word, rank, len(order), needed) for rank, word in enumerate(order)]
    ranked = spark.createDataFrame(ranked, "template int, label string, words array<string>, exact boolean, word string, "
                                           "rank int, size int, needed int")

    words = (texts.where(F.col("text").rlike(_any_word(sorted(rare)))).distinct()
             .select("doc", F.posexplode(F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(WORD + "+"), F.lit(0))).alias("place", "word"))
             .where(F.col("word").isin(vocabulary)))
    longest = BLOCK_LENGTH * max(len(t[2]) for t in templates)
    ahead = Window.partitionBy("doc", "template").orderBy("place").rowsBetween(0, longest - 1)
    blocks = (words.join(F.broadcast(ranked), "word")
              .withColumn("block", F.collect_list(F.struct("place", "word", "rank")).over(ahead))
              .withColumn("block", F.filter("block", lambda b: b["place"] < F.col("place") + BLOCK_LENGTH * F.size("words")))
              .where(F.size("block") >= F.col("needed"))
              .where(F.col("size") - F.array_min(F.transform("block", lambda b: b["rank"])) >= F.col("needed"))
              .withColumn("held", F.size(F.array_distinct(F.transform("block", lambda b: b["word"]))))
              .where(F.col("held") >= F.col("needed")))
    phrase = F.filter("block", lambda b: b["place"] < F.col("place") + F.size("words"))
    base = F.col("exact") & (F.transform(phrase, lambda b: b["word"]) == F.col("words"))
    found = blocks.withColumn("base", base).groupBy("doc").agg(
        F.count_if("base").alias("n_base"),
        F.min(F.when(F.col("base"), F.col("place"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("base"), F.col("place"))).cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(F.col("base"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.max(F.col("held") / F.col("size")).alias("score"))
    counted = texts.select("doc", F.regexp_count("text", F.lit(WORD + "+")).cast("long").alias("n_words"))
    return counted.join(found, "doc", "left").select(
        F.col("doc.id").alias(id_col), "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
