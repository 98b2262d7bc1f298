"""Hashed text features and the labelled rows that text classifiers learn from."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.counting import counter_rows, summed_counters
from fleetspark.llm.kernels import FOLD, NOT_BLANK, RangeHasher, mix, text_chunks, word_ranges
from fleetspark.llm.rows import text_or_empty
from fleetspark.session import cut_lineage


def _letters() -> np.ndarray:
    """Bytes that words consist of: ASCII letters and digits, and all of other scripts."""
    table = np.zeros(256, bool)
    table[48:58] = table[65:91] = table[97:123] = table[128:] = True
    return table


LETTERS = _letters()
MARKS = NOT_BLANK & ~LETTERS
#: First and last characters of scripts without blanks between words (Thai to Burmese, Khmer, kana and Han), and of
#: Hangul, where particles join the word.
DENSE = (("\u0e00", "\u109f"), ("\u1780", "\u17ff"), ("\u3040", "\ud7a3"), ("\uf900", "\ufaff"), ("\uff66", "\uff9f"),
         ("\U00020000", "\U0003ffff"))
#: Lengths of the character sequences that stand for words in such scripts.
DENSE_LENGTHS = (1, 2, 3, 4)


def _sequences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all short character sequences in scripts without blanks."""
    starts = np.flatnonzero(data >= 0xE0)
    lead = np.zeros(len(starts), np.int64)
    for k in range(3):
        lead = lead << 8 | data[np.minimum(starts + k, len(data) - 1)]
    first, last = (np.array([int.from_bytes(pair[k].encode()[:3]) for pair in DENSE]) for k in (0, 1))
    group = np.searchsorted(first, lead, "right") - 1
    starts = starts[(group >= 0) & (lead <= last[group])]
    ends = np.minimum(starts + 3 + (data[starts] >= 0xF0), len(data))
    texts = np.searchsorted(offsets, starts, "right")
    run = np.cumsum(np.r_[True, (starts[1:] != ends[:-1]) | (texts[1:] != texts[:-1])]) if len(starts) else starts
    found = [(np.flatnonzero(run[: len(run) - n + 1] == run[n - 1 :]), n) for n in DENSE_LENGTHS if n <= len(run)]
    return (np.concatenate([starts[:0], *(starts[at] for at, _ in found)]),
            np.concatenate([ends[:0], *(ends[at + n - 1] for at, n in found)]))


@dataclass(frozen=True)
class TermHashing:
    """Which terms of a text become features: words, runs of punctuation, and pairs of neighbours.

    With ``stems``, a word also counts by its first so many characters, for each number given, so
    that the inflected forms of a word share features. Where a script has no blanks between words,
    all short character sequences count too.
    """

    bits: int = 18
    marks: bool = False
    pairs: bool = False
    stems: tuple[int, ...] = ()

    def terms(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct features of each text, as (text number, feature) in ascending order."""
        data = FOLD[data]
        starts, ends, _ = word_ranges(LETTERS[data], offsets)
        if self.marks:
            more, their_ends, _ = word_ranges(MARKS[data], offsets)
            order = np.argsort(np.r_[starts, more], kind="stable")
            starts, ends = np.r_[starts, more][order], np.r_[ends, their_ends][order]
        texts = np.searchsorted(offsets, starts, "right") - 1
        hasher = RangeHasher(data)
        if self.stems:
            characters = np.r_[np.flatnonzero((data & 0xC0) != 0x80), len(data)]
            head = np.searchsorted(characters, starts)
            stems = [np.minimum(characters[np.minimum(head + k, len(characters) - 1)], ends) for k in self.stems]
            more, their_ends = _sequences(data, offsets)
            hashes = np.concatenate([hasher.of(starts, end) for end in (*stems, ends)] + [hasher.of(more, their_ends)])
            texts = np.r_[np.tile(texts, len(self.stems) + 1), np.searchsorted(offsets, more, "right") - 1]
        else:
            hashes = hasher.of(starts, ends)
        if self.pairs and len(texts):
            near = texts[1:] == texts[:-1]
            hashes = np.r_[hashes, mix(hashes[:-1] * np.uint64(31) + hashes[1:])[near]]
            texts = np.r_[texts, texts[1:][near]]
        keys = np.unique((texts.astype(np.uint64) << np.uint64(self.bits)) | (hashes >> np.uint64(64 - self.bits)))
        return (keys >> np.uint64(self.bits)).astype(np.int64), (keys & np.uint64((1 << self.bits) - 1)).astype(np.int64)


@dataclass
class LabelledTerms:
    """Per class: how many labelled texts have each feature, and how many there are; and the features of a sample."""

    counts: np.ndarray
    texts: np.ndarray
    labels: np.ndarray
    starts: np.ndarray
    terms: np.ndarray

    def of_rows(self, rows: np.ndarray) -> LabelledTerms:
        """The same counts with some rows of the sample."""
        sizes = np.diff(self.starts)
        return LabelledTerms(self.counts, self.texts, self.labels[rows], np.r_[0, np.cumsum(sizes[rows])],
                             self.terms[np.repeat(rows, sizes)])

    def kept_out(self, every: int = 5) -> tuple[LabelledTerms, LabelledTerms]:
        """Rows to fit on, and every fifth row to calibrate on; all rows for both if a part would lack a class."""
        out = np.arange(len(self.labels)) % every == 0
        if all(len(np.unique(self.labels[part])) == 2 for part in (out, ~out)):
            return self.of_rows(~out), self.of_rows(out)
        return self, self


def hash_limit(wanted: int, rows: int) -> int:
    """Largest 64-bit hash that about ``wanted`` of so many rows do not exceed."""
    return (1 << 63) - 1 if rows <= wanted else (wanted << 64) // rows - (1 << 63)


def labelled_terms(docs: DataFrame, labels: DataFrame, hashing: TermHashing, max_rows: int,
                   id_col: str, text_col: str, label_col: str, max_terms: int = 20_000_000) -> LabelledTerms:
    """Join texts with their labels and describe them for training.

    Counts cover all labelled rows. The sample, chosen by a hash of the id, has about
    ``max_rows`` rows and ``max_terms`` terms at most. Rows whose label is neither 0 nor 1 are left out.
    """
    size = 1 << hashing.bits
    labels = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    texts_by_label = dict(labels.groupBy("label").count().collect())
    chosen = F.xxhash64(F.lit("sample"), "id") <= hash_limit(max_rows, sum(texts_by_label.values()))
    rows = (docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
            .join(labels.hint("shuffle_hash"), "id").select("text", "label", chosen.alias("chosen")))

    def scan(batches):
        counts = np.zeros((2, size), np.int64)
        for batch in batches:
            label, keep = batch.column(1).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False)
            for row, end, data, offsets in text_chunks(batch.column(0)):
                texts, terms = hashing.terms(data, offsets)
                for k in (0, 1):
                    counts[k] += np.bincount(terms[label[row + texts] == k], minlength=size)
                bounds = np.searchsorted(texts, np.arange(end - row + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(bounds, pa.array(terms.astype(np.int32)))
                part = pa.array(keep[row:end])
                kept = lists.filter(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(label[row:end]).filter(part), kept, pa.nulls(len(kept), pa.int32()), pa.nulls(len(kept), pa.list_(pa.int64()))],
                    ["label", "terms", "slice", "counts"])
        numbers, lists = counter_rows(counts)
        yield pa.RecordBatch.from_arrays([pa.nulls(len(numbers), pa.int32()), pa.nulls(len(numbers), pa.list_(pa.int32())), numbers, lists],
                                         ["label", "terms", "slice", "counts"])

    described = cut_lineage(rows.mapInArrow(scan, "label int, terms array<int>, slice int, counts array<long>"))
    counts = summed_counters(described, 2 * size).reshape(2, size)
    sample = described.where("slice is null").select("label", "terms", F.xxhash64("label", "terms").alias("place"))
    found = sample.agg(F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()[0]
    sample = sample.where(F.col("place") <= hash_limit(max_terms, found)).toArrow().sort_by("place")
    terms = sample["terms"].combine_chunks()
    if isinstance(terms, pa.ChunkedArray):
        terms = pa.concat_arrays(terms.chunks) if terms.num_chunks else pa.array([], pa.list_(pa.int32()))
    starts = np.r_[0, np.cumsum(terms.value_lengths().to_numpy(zero_copy_only=False))].astype(np.int64)
    return LabelledTerms(counts, np.array([texts_by_label.get(k, 0) for k in (0, 1)]), sample["label"].to_numpy(), starts, terms.flatten().to_numpy().astype(np.int64))


def scored(docs: DataFrame, hashing: TermHashing, score, id_col: str, text_col: str) -> DataFrame:
    """Id and score of every text; ``score`` maps (text numbers, terms, number of texts) to scores from 0 to 1."""
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))

    def scan(batches):
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch.column(1)):
                values = score(*hashing.terms(data, offsets), end - row)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), pa.array(values, pa.float64())], ["id", "score"])

    return texts.mapInArrow(scan, f"id {texts.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities, by Newton steps on the logistic loss."""
    slope, offset = 1.0, 0.0
    for _ in range(50):
        p = sigmoid(slope * margins + offset)
        w = np.maximum(p * (1 - p), 1e-9)
        g = np.array([np.sum((p - labels) * margins) + 1e-3 * slope, np.sum(p - labels)])
        h = np.array([[np.sum(w * margins**2) + 1e-3, np.sum(w * margins)], [np.sum(w * margins), np.sum(w) + 1e-6]])
        step = np.clip(np.linalg.solve(h, g), -5, 5)
        slope, offset = slope - step[0], offset - step[1]
        if np.abs(step).max() < 1e-9:
            break
    return float(slope), float(offset)
