"""Find benchmark questions in documents, also when numbers, names and units were exchanged.

Words that a re-worded question would change become typed placeholders. Windows of such
templates are matched by hash; a document then leaks a question if it holds enough of its
windows, or a long enough run of them, and each number or name was exchanged for the same one
throughout. Where they were not, only windows that are the same word for word count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.llm.counting import counter_rows, summed_counters
from fleetspark.llm.features import LETTERS
from fleetspark.llm.kernels import FOLD, RangeHasher, mix, text_chunks, word_ranges
from fleetspark.llm.rows import document_key, text_or_empty

#: Words that are units when they follow a number.
UNITS = ("mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces pound pounds ton tons "
         "ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks month months year years "
         "percent dollar dollars euro euros cent cents degree degrees watt watts volt volts").split()
NUMBER, UNIT, NAME = np.uint64(1), np.uint64(2), np.uint64(3)
#: Bits of the filter that tells windows of no question from the rest; a full filter only lets more pass.
FILTER_BITS = 20
WINDOW_COLUMNS = "place long, window long, slots array<long>"


def unit_hashes() -> np.ndarray:
    data = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
    starts, ends, _ = word_ranges(LETTERS[data], np.array([0, len(data)]))
    return np.sort(RangeHasher(data).of(starts, ends))


def template_words(data: np.ndarray, offsets: np.ndarray, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word: its text's number, its hash, and its hash in the template (a placeholder's for numbers, units and names).

    Points and commas between digits belong to a number. A name is a capitalised word that
    follows another word or a comma, so not the first of a sentence.
    """
    inside, digit = LETTERS[data], (data >= 48) & (data <= 57)
    inside[1:-1] |= digit[:-2] & digit[2:] & ((data[1:-1] == 44) | (data[1:-1] == 46))
    starts, ends, firsts = word_ranges(inside, offsets)
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
    words = RangeHasher(FOLD[data]).of(starts, ends)
    number = digit[starts]
    follows = np.zeros(len(starts), bool)
    follows[1:] = texts[1:] == texts[:-1]
    unit = np.zeros(len(starts), bool)
    unit[1:] = follows[1:] & number[:-1] & np.isin(words[1:], units)
    before = np.r_[0, ends[:-1]] if len(ends) else ends
    gap = starts - before
    blank = data[np.minimum(before, len(data) - 1)] == 32
    comma = (data[np.minimum(before, len(data) - 1)] == 44) & (data[np.maximum(starts - 1, 0)] == 32)
    name = follows & (data[starts] >= 65) & (data[starts] <= 90) & (((gap == 1) & blank) | ((gap == 2) & comma))
    return texts, words, np.select([number, unit, name], [NUMBER, UNIT, NAME], words)


def template_windows(data, offsets, units, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows of ``size`` template words, more than half of them literal: first word, hash, and what words() gives."""
    texts, words, template = template_words(data, offsets, units)
    n = max(0, len(words) - size + 1)
    total, literal = np.zeros(n, np.uint64), np.zeros(n, np.int64)
    for k in range(size):
        total = mix(total + template[k : k + n])
        literal += template[k : k + n] > NAME
    good = (texts[:n] == texts[size - 1 :]) & (2 * literal > size) if n else np.zeros(0, bool)
    at = np.flatnonzero(good)
    return at, total[at], texts, words, template


def _window_rows(texts_frame: DataFrame, size: int, wanted: np.ndarray | None) -> DataFrame:
    """Template windows of each text with the words in their placeholders; ``wanted`` marks hash prefixes to keep."""
    units = unit_hashes()

    def scan(batches):
        for batch in batches:
            for row, _, data, offsets in text_chunks(batch.column(1)):
                at, window, texts, words, template = template_windows(data, offsets, units, size)
                if wanted is not None:
                    keep = wanted[(window >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]
                    at, window = at[keep], window[keep]
                if not len(at):
                    continue
                places = at[:, None] + np.arange(size)
                slot = template[places] <= NAME
                slots = pa.ListArray.from_arrays(np.r_[0, np.cumsum(slot.sum(axis=1))].astype(np.int32), pa.array(words[places][slot].view(np.int64)))
                first = np.searchsorted(texts, np.arange(len(offsets)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + texts[at])), pa.array(at - first[texts[at]]), pa.array(window.view(np.int64)), slots],
                    ["id", "place", "window", "slots"])

    return texts_frame.mapInArrow(scan, f"id {texts_frame.schema['id'].dataType.simpleString()}, {WINDOW_COLUMNS}")


def _window_filter(items: DataFrame) -> np.ndarray:
    """Which hash prefixes occur among the questions' windows, gathered in a table of fixed size."""
    def scan(batches):
        hits = np.zeros(1 << FILTER_BITS, np.int64)
        for batch in batches:
            hits += np.bincount(batch.column(0).to_numpy().view(np.uint64) >> np.uint64(64 - FILTER_BITS), minlength=len(hits))
        if hits.any():
            yield pa.RecordBatch.from_arrays(list(counter_rows(hits)), ["slice", "counts"])

    return summed_counters(items.select("window").mapInArrow(scan, "slice int, counts array<long>"), 1 << FILTER_BITS) > 0


def _longest_run(places: Column, size: int) -> Column:
    """Words in the longest run of neighbouring windows; ``places`` is sorted by their number in the question."""
    def extend(run, p):
        words = F.when(p["number"] <= run["number"] + 1, run["words"] + F.least(p["at"] - run["at"], F.lit(size))).otherwise(F.lit(size).cast("long"))
        return F.struct(p["number"].alias("number"), p["at"].alias("at"), words.alias("words"), F.greatest(run["most"], words).alias("most"))

    start = F.struct(F.lit(-1).alias("number"), *(F.lit(0).cast("long").alias(c) for c in ("at", "words", "most")))
    return F.aggregate(places, start, extend, lambda run: run["most"])


def _leaks(docs: DataFrame, items: DataFrame, size: int, share: float, run: int) -> DataFrame:
    """doc, item and how much of the item the document holds; both frames have id and text."""
    asked = _window_rows(items, size, None)
    found = _window_rows(docs, size, _window_filter(asked))
    totals = asked.groupBy("id").agg(F.count_distinct("place").alias("item_windows")).withColumnRenamed("id", "item")
    numbered = asked.withColumn("number", F.dense_rank().over(Window.partitionBy("id").orderBy("place")))
    hits = found.withColumnsRenamed({"id": "doc", "slots": "given"}).join(
        numbered.withColumnsRenamed({"id": "item", "place": "at"}), "window")
    lined_up = hits.groupBy("doc", "item", (F.col("place") - F.col("at")).alias("shift")).agg(
        F.array_sort(F.collect_set(F.struct("number", "at", (F.col("slots") == F.col("given")).alias("same")))).alias("places"),
        F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("slots", "given")))).alias("exchanged"))
    steady = F.size(F.array_distinct(F.transform("exchanged", lambda e: e["slots"]))) == F.size("exchanged")
    reworded = F.exists("exchanged", lambda e: e["slots"] != e["given"])
    held = F.when(steady, F.col("places")).otherwise(F.filter("places", lambda p: p["same"]))
    return (lined_up.select("doc", "item", (steady & reworded).alias("reworded"), held.alias("places"))
            .select("doc", "item", "reworded", _longest_run(F.col("places"), size).alias("run"), F.explode("places.at").alias("at"))
            .groupBy("doc", "item", "at").agg(F.min("reworded").alias("reworded"), F.max("run").alias("run"))
            .groupBy("doc", "item").agg(F.count("*").alias("found_windows"), F.max("reworded").alias("reworded"), F.max("run").alias("run"))
            .join(totals, "item").where((F.col("found_windows") >= share * F.col("item_windows")) | (F.col("run") >= run)).drop("run"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", size: int = 5, share: float = 0.5, run: int = 13) -> DataFrame:
    """Which documents hold which benchmark questions.

    One row per document and question of whose template windows (``size`` words) at least
    ``share`` are in the document, or neighbouring ones that cover ``run`` words: both ids, ``found_windows``, ``item_windows`` and
    ``reworded`` (a number, unit or name differs). Questions with fewer words than a window, or
    mostly of placeholders, are never found; null and empty texts match nothing. Repeated rows
    give one result.
    """
    out = _leaks(docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")),
                 benchmark.select(F.col(item_col).alias("id"), text_or_empty(item_text_col).alias("text")), size, share, run)
    return out.select(F.col("doc").alias(id_col), F.col("item").alias(item_col), "found_windows", "item_windows", "reworded")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", size: int = 5, share: float = 0.5, run: int = 13) -> DataFrame:
    """All columns of the documents that hold no benchmark question (see ``find_leaks``)."""
    keyed = docs.select(F.struct("*").alias("row"), document_key(id_col, text_col).alias("doc"), text_or_empty(text_col).alias("text"))
    leaks = _leaks(keyed.select(F.col("doc").alias("id"), "text"),
                   benchmark.select(F.col(item_col).alias("id"), text_or_empty(item_text_col).alias("text")), size, share, run)
    kept = keyed.select("row", "doc").join(leaks.select("doc").distinct().hint("shuffle_hash"), "doc", "left_anti")
    return kept.select("row.*")
