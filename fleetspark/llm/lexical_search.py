"""Ranked lexical search for a set of questions over all documents, by sorted reads only (NRA).

One scan counts the questions' terms in every document and in the corpus. Documents are then
searched block by block. A block has for each term a list of its documents sorted by impact, and a
question reads its lists from the top, all to the same depth. A document's score lies between the
sum of the impacts read for it and that sum plus the last impact read from every list where it has
not turned up. Reading goes on until no other document can reach the top and the interval of every
one that can is a single value, so places, ties and scores are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.llm.counting import SLICE, counter_rows, summed_counters
from fleetspark.llm.features import LETTERS
from fleetspark.llm.kernels import FOLD, RangeHasher, text_chunks, word_ranges
from fleetspark.llm.rows import text_or_empty
from fleetspark.session import cut_lineage

#: Questions, and bytes of their texts, that are searched for in one go.
QUESTIONS, QUESTION_BYTES = 5000, 8 << 20
#: Documents, and term counts of theirs, from which on a block is complete.
BLOCK_DOCUMENTS, BLOCK_COUNTS = 8192, 2_000_000
#: Entries of each list that the first read takes; every later one takes twice as many.
FIRST_READ = 64
#: Stands for a null id: it comes before all others.
NO_ID = -(1 << 63)


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, and how many each text has. Terms are runs of letters and digits, A-Z lower-cased."""
    data = FOLD[data]
    starts, ends, firsts = word_ranges(LETTERS[data], offsets)
    return RangeHasher(data).of(starts, ends), np.diff(firsts)


@dataclass
class Questions:
    """Terms of a run of questions: numbers in the shared, ascending vocabulary, and how often each occurs."""

    ids: list
    vocabulary: np.ndarray
    terms: list[np.ndarray]
    repeats: list[np.ndarray]

    @classmethod
    def of(cls, rows: list[tuple]) -> Questions:
        hashes = [_terms(data, offsets) for _, _, data, offsets in text_chunks(pa.array([text for _, text in rows], pa.string()))]
        terms, counts = (np.concatenate(x) for x in zip(*hashes))
        vocabulary, numbers = np.unique(terms, return_inverse=True)
        own = [np.unique(part, return_counts=True) for part in np.split(numbers, np.cumsum(counts)[:-1])]
        return cls([i for i, _ in rows], vocabulary, [t for t, _ in own], [r for _, r in own])

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are terms of a question, and their numbers."""
        if not len(self.vocabulary):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        likely = np.zeros(1 << 16, bool)
        likely[self.vocabulary >> np.uint64(48)] = True
        at = np.flatnonzero(likely[hashes >> np.uint64(48)])
        number = np.minimum(np.searchsorted(self.vocabulary, hashes[at]), len(self.vocabulary) - 1)
        same = self.vocabulary[number] == hashes[at]
        return at[same], number[same]


def question_runs(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple]]:
    """Distinct questions in runs of bounded size, read one partition at a time."""
    run, size = [], 0
    for row in items.select(id_col, text_or_empty(text_col).alias("text")).distinct().toLocalIterator():
        run.append((row[0], row["text"]))
        size += len(row["text"])
        if len(run) >= QUESTIONS or size >= QUESTION_BYTES:
            yield run
            run, size = [], 0
    if run:
        yield run


def read_until_resolved(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, top: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may be among the ``top`` of this block and reach ``floor``, with their exact scores.

    ``lists`` are (documents, impacts), impacts descending. At least all documents with one of the
    ``top`` highest scores are returned, equal scores included.
    """
    lower = np.zeros(documents, np.int64)
    seen = np.zeros((len(lists), documents), bool)
    depth, step, candidates = 0, FIRST_READ, None
    while True:
        last = np.zeros(len(lists), np.int64)
        for k, (docs, impacts) in enumerate(lists):
            part = docs[depth : depth + step]
            lower[part] += impacts[depth : depth + step]
            seen[k, part] = True
            if depth + step < len(docs):
                last[k] = impacts[depth + step]
        depth, step = depth + step, 2 * step
        known = np.flatnonzero(lower) if candidates is None else candidates
        sums = lower[known]
        least = max(floor, int(np.partition(sums, -top)[-top]) if len(sums) >= top else 1)
        if candidates is None and last.sum() >= least:
            continue  # a document not read so far may still belong to the top
        upper = sums + last @ ~seen[:, known]
        keep = upper >= least
        candidates, open_ends = known[keep], upper[keep] > sums[keep]
        if not open_ends.any():
            return candidates, lower[candidates]


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 20, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``top`` documents for each item: item id, rank (from 1), document id, score.

    With N documents that have terms, L terms in all of them, n terms in the document, df documents that
    hold a term and tf uses of it in the document: w = floor(1000 ln((2N + 2) / (2 df + 1))),
    m = 75 + 25 n N div L, and the score is the sum of w (10^9 tf div (1000 tf + 12 m)) over the item's
    terms, repeats included. Documents without a term of the item are not ranked; equal scores are ranked
    by ascending id, null first.

    Null and empty texts have no terms. Repeated items are ranked once, and items that share an id but not
    a text apart; a repeated document row is a document of its own. Document ids are whole numbers.
    """
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), text_or_empty(text_col).alias("text"))
    kind = items.schema[item_col].dataType.simpleString()
    found = [_rank(texts, Questions.of(run), top, item_col, kind) for run in question_runs(items, item_col, item_text_col)]
    if not found:
        return docs.sparkSession.createDataFrame([], f"`{item_col}` {kind}, rank int, `{id_col}` long, score long")
    id_or_null = F.when(F.col("id") != NO_ID, F.col("id"))
    return reduce(DataFrame.union, found).select(item_col, "rank", id_or_null.alias(id_col), "score")


def _rank(texts: DataFrame, questions: Questions, top: int, item_col: str, kind: str) -> DataFrame:
    size = len(questions.vocabulary)
    padded = -(-(size + 2) // SLICE) * SLICE
    columns = ["id", "n", "terms", "uses", "slice", "counts"]

    def count(batches):
        totals = np.zeros(padded, np.int64)
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch.column(1)):
                hashes, lengths = _terms(data, offsets)
                totals[size] += np.count_nonzero(lengths)
                totals[size + 1] += len(hashes)
                at, number = questions.find(hashes)
                keys = np.sort(np.repeat(np.arange(len(lengths)), lengths)[at] * size + number)
                starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
                text, term = keys[starts] // max(size, 1), keys[starts] % max(size, 1)
                totals[:size] += np.bincount(term, minlength=size)
                bounds = np.searchsorted(text, np.arange(end - row + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(bounds, pa.array(v.astype(np.int32))) for v in (term, np.diff(np.r_[starts, len(keys)]))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), pa.array(lengths.astype(np.int64)), *lists,
                                                  pa.nulls(end - row, pa.int32()), pa.nulls(end - row, pa.list_(pa.int64()))], columns)
        numbers, counts = counter_rows(totals)
        none = [pa.nulls(len(numbers), t) for t in (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()))]
        yield pa.RecordBatch.from_arrays([*none, numbers, counts], columns)

    counted = cut_lineage(texts.mapInArrow(count, "id long, n long, terms array<int>, uses array<int>, slice int, counts array<long>"))
    totals = summed_counters(counted, padded)
    documents, length = int(totals[size]), int(totals[size + 1])
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in totals[:size]], np.int64)

    def search(batches):
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(questions.ids)
        for ids, lengths, counts, terms, uses in _blocks(batches):
            doc = np.repeat(np.arange(len(ids)), counts)
            m = 75 + 25 * lengths * documents // max(length, 1)
            impacts = weights[terms] * (1_000_000_000 * uses // (1000 * uses + 12 * m[doc]))
            order = np.lexsort((-impacts, terms))
            bounds = np.searchsorted(terms[order], np.arange(size + 1))
            doc, impacts = doc[order], impacts[order]
            for k, (own, repeats) in enumerate(zip(questions.terms, questions.repeats)):
                lists = [(doc[a:b], impacts[a:b] * r) for a, b, r in zip(bounds[own], bounds[own + 1], repeats) if a < b]
                if not lists:
                    continue
                old_ids, old = best[k]
                near, scores = read_until_resolved(lists, len(ids), top, int(old[-1]) if len(old) == top else 1)
                near_ids, scores = np.r_[old_ids, ids[near]], np.r_[old, scores]
                first = np.lexsort((near_ids, -scores))[:top]
                best[k] = near_ids[first], scores[first]
        rows = np.repeat(np.arange(len(best)), [len(i) for i, _ in best])
        yield pa.RecordBatch.from_arrays([pa.array(rows), *(pa.array(np.concatenate([b[k] for b in best])) for k in (0, 1))], ["item", "id", "score"])

    found = counted.where("slice is null and size(terms) > 0").select("id", "n", "terms", "uses").mapInArrow(search, "item long, id long, score long")
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    names = texts.sparkSession.createDataFrame(list(enumerate(questions.ids)), f"item long, `{item_col}` {kind}")
    return ranked.join(F.broadcast(names), "item").select(item_col, "rank", "id", "score")


def _blocks(batches):
    """Join batches to blocks: ids, lengths, numbers of terms, and the terms and uses of all documents in a row."""
    def joined():
        ids, lengths, counts, terms, uses = (np.concatenate(x) for x in zip(*parts))
        return ids, lengths, counts, terms.astype(np.int64), uses.astype(np.int64)

    parts, documents, held = [], 0, 0
    for batch in batches:
        for first in range(0, batch.num_rows, BLOCK_DOCUMENTS):
            ids, lengths, terms, uses = batch.slice(first, BLOCK_DOCUMENTS).columns
            parts.append((ids.to_numpy(), lengths.to_numpy(), terms.value_lengths().to_numpy(), terms.flatten().to_numpy(), uses.flatten().to_numpy()))
            documents, held = documents + len(ids), held + len(parts[-1][3])
            if documents >= BLOCK_DOCUMENTS or held >= BLOCK_COUNTS:
                yield joined()
                parts, documents, held = [], 0, 0
    if parts:
        yield joined()
