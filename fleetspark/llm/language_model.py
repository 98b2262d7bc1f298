"""Log-probabilities of texts under a word-pair model kept in log-frequency Bloom filters.

A pair seen c times is stored as the keys (pair, 1) .. (pair, 1 + log2 c): its count is read back
by asking for one level after the other until one is absent. Counting deals word pairs to groups by
hash; every group builds its own slice of the filter where its counts are, so only finished slices
travel. Slices, and exact counts of single words, are broadcast in segments of bounded size, one
after the other: what a segment contributes to a text's log-probability is a sum over the tokens it
knows, so any number of segments gives the same score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.kernels import FOLD, NOT_BLANK, RangeHasher, mix, text_chunks, word_ranges
from fleetspark.llm.rows import document_key, text_or_empty
from fleetspark.session import cut_lineage

#: Hash of the token that ends each text, which is also what comes before its first word.
END = np.uint64(0xA0761D6478BD642F)
#: Words are dealt to 2**BUCKET_BITS buckets, and the pairs that end in a bucket's words to 2**SLICE_BITS slices of it.
BUCKET_BITS, SLICE_BITS = 8, 2
GROUP_BITS = BUCKET_BITS + SLICE_BITS
KEY_BITS = 48
#: Bits in a filter for each stored key, and how many of them a key sets: one absent key in 64 looks present.
FILTER_BITS, PROBES = 9, 6
_LOW = np.uint64(0xFFFFFFFF)
#: Distinct pairs that a counting task holds before it passes them on.
HELD_PAIRS = 1 << 21


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and hash of the token before, for all tokens of a run of texts."""
    data = FOLD[data]
    starts, ends, firsts = word_ranges(NOT_BLANK[data], offsets)
    counts = np.diff(firsts)
    texts = np.repeat(np.arange(len(counts)), counts + 1)
    last = np.cumsum(counts + 1) - 1
    words = np.empty(len(texts), np.uint64)
    is_end = np.zeros(len(texts), bool)
    is_end[last] = True
    words[is_end] = END
    words[~is_end] = RangeHasher(data).of(starts, ends)
    before = np.empty_like(words)
    before[1:] = words[:-1]
    before[:1] = END
    return texts, words, before


def pair_keys(words: np.ndarray, before: np.ndarray) -> np.ndarray:
    """A pair's bucket (that of its second word), then its slice and key by the hash of both words."""
    both = mix(before * np.uint64(0x9E3779B97F4A7C15) + words)
    return (words >> np.uint64(64 - BUCKET_BITS) << np.uint64(KEY_BITS + SLICE_BITS)) | (both >> np.uint64(64 - KEY_BITS - SLICE_BITS))


def _counted(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, with their summed counts."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    if counts is None:
        return keys[starts], np.diff(np.r_[starts, len(keys)]).astype(np.int64)
    return keys[starts], np.add.reduceat(counts, starts) if len(keys) else counts


def _probes(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and stride of the probes for (key, level)."""
    spread = mix(keys + np.uint64(level * 0x632BE59BD9B4E019 % (1 << 64)))
    return spread & _LOW, spread >> np.uint64(32) | np.uint64(1)


def _bit(start: np.ndarray, stride: np.ndarray, probe: int, bits: np.ndarray) -> np.ndarray:
    """Bit that a probe looks at, in filters of so many bits."""
    return ((start + stride * np.uint64(probe)) & _LOW) * bits >> np.uint64(32)


def levels_of(counts: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log2(counts)).astype(np.int64)


def filter_slice(keys: np.ndarray, counts: np.ndarray) -> tuple[bytes, int]:
    """Filter that holds each key with the logarithm of its count, and its number of bits."""
    levels = levels_of(counts)
    bits = min(8 * int(levels.sum() * FILTER_BITS // 8 + 1), (1 << 32) - 8)
    marked = np.zeros(bits, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        stored = keys[levels >= level]
        start, stride = _probes(stored, level)
        for probe in range(PROBES):
            marked[_bit(start, stride, probe, np.uint64(bits))] = True
    return np.packbits(marked, bitorder="little").tobytes(), bits


def _count_pairs(batches):
    """Counts of words and of pairs, as rows for each group: words have groups below 0."""
    def rows(keys, counts, words, uses):
        group, own = (keys >> np.uint64(KEY_BITS)).astype(np.int64), (words >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        out = []
        for numbers, values, sums, width in ((group, keys, counts, 6), (-1 - own, words, uses, 8)):
            edges = np.flatnonzero(np.r_[True, numbers[1:] != numbers[:-1], True]) if len(numbers) else []
            flat = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
            out += [(int(numbers[a]), flat[a:b].tobytes(), sums[a:b].astype(np.uint32).tobytes()) for a, b in zip(edges, edges[1:])]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.binary(), pa.binary()))], ["group", "keys", "counts"])

    def merged(parts):
        return _counted(np.concatenate([k for k, _ in parts]), np.concatenate([c for _, c in parts]))

    pairs, words, held = [], [], 0
    for batch in batches:
        for _, _, data, offsets in text_chunks(batch.column(0)):
            _, own, before = tokens(data, offsets)
            pairs.append(_counted(pair_keys(own, before)))
            words.append(_counted(own))
            held += len(pairs[-1][0])
            if held >= HELD_PAIRS:
                pairs, words = [merged(pairs)], [merged(words)]
                held = len(pairs[0][0])
                if held >= HELD_PAIRS // 2:
                    yield rows(*pairs[0], *words[0])
                    pairs, words, held = [], [], 0
    if pairs:
        yield rows(*merged(pairs), *merged(words))


def _build_slices(batches):
    """Sum the counts of this task's groups and turn them into word tables and filter slices."""
    parts = [part for batch in batches for part in zip(*(batch.column(c).to_pylist() for c in range(3)))]
    of_words = [(np.frombuffer(k, "<u8"), np.frombuffer(c, np.uint32).astype(np.int64)) for g, k, c in parts if g < 0]
    of_pairs = []
    for g, k, c in parts:
        if g >= 0:
            wide = np.zeros((len(k) // 6, 8), np.uint8)
            wide[:, :6] = np.frombuffer(k, np.uint8).reshape(-1, 6)
            of_pairs.append((wide.view("<u8").ravel() | (np.uint64(g) << np.uint64(KEY_BITS)), np.frombuffer(c, np.uint32).astype(np.int64)))
    parts.clear()
    schema = pa.schema([("bucket", pa.int32()), ("slice", pa.int32()), ("words", pa.binary()), ("counts", pa.binary()), ("n", pa.int64()),
                        ("filter", pa.binary()), ("bits", pa.int64())])
    for kind, found in (("words", of_words), ("pairs", of_pairs)):
        if not found:
            continue
        keys, counts = _counted(np.concatenate([k for k, _ in found]), np.concatenate([c for _, c in found]))
        found.clear()
        group = keys >> np.uint64(64 - BUCKET_BITS if kind == "words" else KEY_BITS)
        edges = np.flatnonzero(np.r_[True, group[1:] != group[:-1], True])
        for a, b in zip(edges, edges[1:]):
            g = int(group[a])
            if kind == "words":
                row = (g, -1, keys[a:b].tobytes(), counts[a:b].tobytes(), int(counts[a:b].sum()), None, 0)
            else:
                row = (g >> SLICE_BITS, g & ((1 << SLICE_BITS) - 1), None, None, 0, *filter_slice(keys[a:b], counts[a:b]))
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)


@dataclass
class Segment:
    """Word counts and pair filters of the buckets from ``first`` up to, not including, ``end``."""

    first: int
    end: int
    words: np.ndarray
    uses: np.ndarray
    filters: np.ndarray
    starts: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, first: int, end: int) -> Segment:
        rows = rows.sort_by([("bucket", "ascending"), ("slice", "ascending")]).to_pylist()
        starts, bits = (np.zeros((end - first) << SLICE_BITS, np.uint64) for _ in range(2))
        filters, size = [], 0
        for row in rows:
            if row["bits"]:
                at = ((row["bucket"] - first) << SLICE_BITS) + row["slice"]
                starts[at], bits[at] = 8 * size, row["bits"]
                filters.append(row["filter"])
                size += len(row["filter"])
        join = lambda name, kind: np.frombuffer(b"".join(r[name] for r in rows if r[name]), kind)
        return cls(first, end, join("words", np.uint64), join("counts", np.int64), np.frombuffer(b"".join(filters), np.uint8), starts, bits)

    def word_uses(self, words: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.uses[at], 0)

    def pair_uses(self, keys: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Counts of pairs as far as their logarithm tells, and at most ``most``."""
        order = np.argsort(keys)
        new = np.ones(len(keys), bool)
        new[1:] = keys[order[1:]] != keys[order[:-1]]
        keys, most = keys[order[new]], most[order[new]]
        group = (keys >> np.uint64(KEY_BITS)).astype(np.int64) - (self.first << SLICE_BITS)
        levels = np.zeros(len(keys), np.int64)
        at = np.flatnonzero((self.bits[group] > 0) & (most > 0))
        keys, starts, bits = keys[at], self.starts[group[at]], self.bits[group[at]]
        level = 0
        while len(at):
            level += 1
            start, stride = _probes(keys, level)
            present = np.arange(len(at))
            for probe in range(PROBES):
                bit = starts[present] + _bit(start[present], stride[present], probe, bits[present])
                present = present[self.filters[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1]
            levels[at[present]] = level
            present = present[most[at[present]] >> level > 0]
            at, keys, starts, bits = at[present], keys[present], starts[present], bits[present]
        low = np.exp2(levels - 1.0)
        uses = np.where(levels > 0, np.minimum(np.sqrt(low * (2 * low - 1)), most), 0.0)
        out = np.empty(len(order))
        out[order] = uses[np.cumsum(new) - 1]
        return out


@dataclass
class LanguageModel:
    """Slices of the model as a table, and the totals that turn counts into probabilities."""

    slices: DataFrame
    total: int
    distinct: int
    sizes: list[int]

    def segments(self, limit: int) -> list[tuple[int, int]]:
        """Runs of buckets of at most ``limit`` bytes each, unless one bucket alone is larger."""
        runs, first, held = [], 0, 0
        for bucket, size in enumerate(self.sizes):
            if held and held + size > limit:
                runs.append((first, bucket))
                first, held = bucket, 0
            held += size
        return [*runs, (first, len(self.sizes))]


def fit_language_model(docs: DataFrame, text_col: str = "text") -> LanguageModel:
    """Count all words and word pairs of the texts. Null texts are empty; a text's end counts as a word."""
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = docs.select(text_or_empty(text_col)).mapInArrow(_count_pairs, "group int, keys binary, counts binary")
    slices = cut_lineage(counted.repartition(tasks, "group").mapInArrow(
        _build_slices, "bucket int, slice int, words binary, counts binary, n long, filter binary, bits long"))
    size = lambda c: F.coalesce(F.octet_length(c), F.lit(0))
    found = slices.groupBy("bucket").agg(F.sum("n").alias("n"), F.sum(F.floor(size("words") / 8)).alias("distinct"),
                                         F.sum(size("words") + size("counts") + size("filter")).alias("size")).collect()
    sizes = [0] * (1 << BUCKET_BITS)
    for row in found:
        sizes[row["bucket"]] = row["size"]
    return LanguageModel(slices, sum(r["n"] for r in found), sum(r["distinct"] for r in found), sizes)


def score_texts(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text", add: float = 0.1,
                prior: float = 50.0, segment_bytes: int = 64 << 20) -> DataFrame:
    """Log10 probability of every text.

    Returns per row: id, n_tokens (words and the end), n_known (tokens seen in training), train_tokens,
    base_score (each word by itself, ``add`` added to its count) and score (each word after the one
    before: the pair's count, smoothed towards the word's own probability by ``prior`` imagined uses).
    Null texts are empty: their only token is the end. Repeated rows come back repeatedly; null ids are ids.

    At most ``segment_bytes`` of the model are broadcast at a time (more only if a 256th of it is larger);
    each further segment reads the texts once more.
    """
    spark = docs.sparkSession
    kind = docs.select(document_key(id_col, text_col).alias("doc")).schema["doc"].dataType.simpleString()
    rows = docs.select(document_key(id_col, text_col).alias("doc"), text_or_empty(text_col).alias("text"))
    norm = model.total + add * (model.distinct + 1)
    columns = ["n_tokens", "n_known", "base_score", "score"]
    runs, parts = model.segments(segment_bytes), []

    def scored(first: int, end: int) -> DataFrame:
        held = spark.sparkContext.broadcast(Segment.of(model.slices.where(F.col("bucket").between(first, end - 1)).toArrow(), first, end))

        def scan(batches):
            segment = held.value
            for batch in batches:
                for row, stop, data, offsets in text_chunks(batch.column(1)):
                    texts, words, before = tokens(data, offsets)
                    if len(runs) > 1:
                        bucket = words >> np.uint64(64 - BUCKET_BITS)
                        own = (bucket >= first) & (bucket < end)
                        texts, words, before = texts[own], words[own], before[own]
                    uses = segment.word_uses(words)
                    alone = (uses + add) / norm
                    pairs = segment.pair_uses(pair_keys(words, before), uses)
                    # Every token is also the one before another, or before the first: its own count divides once.
                    after = np.log10(pairs + prior * alone) - np.log10(uses + prior)
                    sums = [np.bincount(texts, w, stop - row) for w in (None, uses > 0, np.log10(alone), after)]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(row, stop - row), *(pa.array(s.astype(t)) for s, t in zip(sums, (np.int64, np.int64, float, float)))],
                        ["doc", *columns])

        return cut_lineage(rows.mapInArrow(scan, f"doc {kind}, n_tokens long, n_known long, base_score double, score double")), held

    for run in runs:
        part, held = scored(*run)
        held.destroy()
        parts.append(part)
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.union(part)
    copies = F.col("rows") / len(runs)
    sums = whole.groupBy("doc").agg(F.count("*").alias("rows"), *[F.sum(c).alias(c) for c in columns])
    each = lambda c: (F.col(c) / copies).cast("double" if "score" in c else "long").alias(c)
    return (sums.withColumn("copy", F.explode(F.sequence(F.lit(1), copies.cast("int"))))
            .select(F.col("doc.id").alias(id_col), each("n_tokens"), each("n_known"), F.lit(model.total).cast("long").alias("train_tokens"),
                    each("base_score"), each("score")))
