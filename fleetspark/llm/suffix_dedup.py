"""Remove long passages that occur anywhere else in the corpus, byte for byte.

A byte goes if some string of ``length`` bytes that covers it also starts at another place.
The places where such strings start are suffixes; they are sorted into buckets only as deep
as ``length``, by bucket-pointer refinement:

1. The first bucket of a suffix is a q-gram within its first ``length`` bytes, the one with
   the smallest hash. Neighbouring suffixes share it, so a run of them is one row.
2. A bucket with a single run holds no repeat. Runs with equal bytes throughout repeat as a whole.
3. What is left is refined by the bucket identifiers of further offsets: hashes of the bytes
   around the q-gram, first for 16 suffixes at once, then for each. One run stands for all
   its equals, so the identifiers found for it are used again for them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.kernels import CHUNK_BYTES, RangeHasher, mix, text_chunks
from fleetspark.llm.rows import document_key, text_or_empty
from fleetspark.session import cut_lineage

#: Suffixes that the second refinement takes together.
STEP = 16
RUN = ["doc", "start", "count", "anchor", "bucket", "content"]


def _run_schema(docs: DataFrame) -> str:
    return f"doc {docs.schema['doc'].dataType.simpleString()}, start long, count int, anchor int, bucket long, content long"


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    padded = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def _first_runs(length: int, gram: int):
    """Runs of suffixes that share their smallest q-gram, for every text of a batch."""
    width = length - gram + 1

    def scan(batches):
        for batch in batches:
            for row, _, whole, offsets in text_chunks(batch.column(1)):
                for base in range(0, len(whole), CHUNK_BYTES):
                    data = whole[base : base + CHUNK_BYTES + length - 1]
                    if len(data) < length:
                        continue
                    hasher = RangeHasher(data)
                    grams = hasher.windows(gram)
                    bits = np.uint64(len(data).bit_length())
                    place = np.arange(len(grams), dtype=np.uint64)
                    least = _window_minima((grams >> bits << bits) | place, width)
                    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
                    starts = np.arange(len(anchor))
                    text = np.searchsorted(offsets, starts + base, "right") - 1
                    whole_inside = starts + base + length <= offsets[text + 1]
                    new = np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]
                    first = np.flatnonzero(new & whole_inside)
                    inside = np.r_[0, np.cumsum(whole_inside)]
                    after = np.r_[np.flatnonzero(new), len(anchor)]
                    count = inside[after[np.searchsorted(after, first, "right")]] - inside[first]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(row + text[first])), pa.array(first + base - offsets[text[first]]),
                         pa.array(count.astype(np.int32)), pa.array((anchor[first] - first).astype(np.int32)),
                         pa.array(grams[anchor[first]].view(np.int64)),
                         pa.array(hasher.of(first, first + count + length - 1).view(np.int64))], RUN)
    return scan


def refine(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split runs into those that repeat as a whole and those that need a closer look.

    Of equal runs one is looked at more closely, if its bucket holds different ones too.
    """
    classes = runs.groupBy("bucket", "content").agg(
        F.count("*").alias("places"), F.min(F.struct("doc", "start", "count", "anchor")).alias("run"))
    classes = cut_lineage(classes.join(classes.groupBy("bucket").agg(F.count("*").alias("kinds")), "bucket")
                          .where("places > 1 or kinds > 1"))
    repeated = (runs.join(classes.where("places > 1").select("bucket", "content"), ["bucket", "content"], "left_semi")
                .select("doc", "start", "count"))
    return repeated, classes.where("kinds > 1").select("run.*")


def repeated_runs(runs: DataFrame) -> DataFrame:
    """Runs whose bytes also stand elsewhere."""
    same = runs.groupBy("bucket", "content").count().where("count > 1").select("bucket", "content")
    return runs.select("bucket", "content", "doc", "start", "count").join(same, ["bucket", "content"], "left_semi").select("doc", "start", "count")


def _closer_runs(length: int, step: int):
    """Runs of at most ``step`` suffixes, aligned to the shared q-gram, from the bytes of larger runs."""
    def scan(batches):
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch.column(4)):
                count = batch.column(2).slice(row, end - row).to_numpy().astype(np.int64)
                anchor = batch.column(3).slice(row, end - row).to_numpy().astype(np.int64)
                run = np.repeat(np.arange(end - row), count)
                shift = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
                group = (anchor[run] - shift) // step
                first = np.flatnonzero(np.r_[True, (run[1:] != run[:-1]) | (group[1:] != group[:-1])])
                size = np.diff(np.r_[first, len(run)])
                run, shift, group = run[first], shift[first], group[first]
                hasher = RangeHasher(data)
                at = offsets[run] + shift
                common = offsets[run] + anchor[run] - group * step
                bucket = hasher.of(common, common + length - step + 1)
                content = mix(hasher.of(at, at + size + length - 1) + (anchor[run] - shift).astype(np.uint64))
                begin = batch.column(1).slice(row, end - row).to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + run)), pa.array(begin[run] + shift), pa.array(size.astype(np.int32)),
                     pa.array((anchor[run] - shift).astype(np.int32)),
                     pa.array(mix(bucket + group.astype(np.uint64)).view(np.int64)), pa.array(content.view(np.int64))], RUN)
    return scan


def _compressed(batches):
    """Texts as they travel to a join."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        texts = pa.array((compress(t.as_buffer()) for t in batch.column(1)), pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), texts], ["doc", "text"])


def _bytes_of_runs(length: int):
    """Each run with the bytes that its suffixes cover up to ``length``."""
    def cut(batches):
        expand = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for first in range(0, batch.num_rows, 100):
                part = batch.slice(first, 100)
                runs = part.column(2)
                owner = np.repeat(np.arange(part.num_rows), runs.value_lengths().to_numpy())
                runs = runs.flatten()
                start, count = (runs.field(k).to_numpy() for k in (0, 1))
                texts = [expand(t.as_buffer()) for t in part.column(1)]
                pieces = [texts[o][a : a + n + length - 1] for o, a, n in zip(owner.tolist(), start.tolist(), count.tolist())]
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(owner)), runs.field(0), runs.field(1), runs.field(2),
                                                  pa.array(pieces, pa.binary())], ["doc", "start", "count", "anchor", "bytes"])
    return cut


def _cut_out(batches):
    """Bytes of each text outside its repeated stretches."""
    expand = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        kept, lengths, removed, spans = [], [], [], []
        for text, stretches in zip(batch.column(1), batch.column(2)):
            data = expand(text.as_buffer())
            at, gone, n, parts = 0, 0, 0, []
            if stretches.is_valid:
                starts, ends = (stretches.values.field(k).to_numpy() for k in (0, 1))
                order = np.argsort(starts, kind="stable")
                starts, ends = starts[order], np.maximum.accumulate(ends[order])
                apart = np.r_[True, starts[1:] > ends[:-1]]
                for a, b in zip(starts[apart].tolist(), ends[np.r_[apart[1:], True]].tolist()):
                    parts.append(data[at:a])
                    at, gone, n = b, gone + b - a, n + 1
            parts.append(data[at:])
            kept.append(b"".join(parts))
            lengths.append(len(data))
            removed.append(gone)
            spans.append(n)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), pa.array(lengths, pa.int64()),
                                          pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
                                         ["doc", "kept", "n_bytes", "n_removed", "n_spans"])


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           length: int = 400, gram: int = 64) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts elsewhere.

    Returns per row: id, ``kept`` (the remaining UTF-8 bytes; a cut may fall inside a
    character), ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed stretches).
    Strings never cross documents, may overlap, and are judged on the input. All copies go,
    the first one too. A row delivered twice repeats its own text. Null and short texts stay
    as they are (null as empty). Other columns are ignored.
    """
    if not STEP <= gram <= length - STEP:
        raise ValueError(f"gram must lie between {STEP} and length - {STEP}")
    texts = docs.select(document_key(id_col, text_col).alias("doc"), text_or_empty(text_col).cast("binary").alias("text"))
    schema = _run_schema(texts)
    runs = cut_lineage(texts.mapInArrow(_first_runs(length, gram), schema))
    repeated, unsure = refine(runs)

    unsure = unsure.groupBy("doc").agg(F.collect_list(F.struct("start", "count", "anchor")).alias("runs"))
    kind = texts.schema["doc"].dataType.simpleString()
    travelling = texts.mapInArrow(_compressed, f"doc {kind}, text binary")
    pieces = cut_lineage(travelling.join(unsure.hint("shuffle_hash"), "doc").select("doc", "text", "runs").mapInArrow(
        _bytes_of_runs(length), f"doc {kind}, start long, count int, anchor int, bytes binary"))
    more, unsure = refine(pieces.mapInArrow(_closer_runs(length, STEP), schema))

    small = (pieces.withColumnsRenamed({"start": "from", "anchor": "at"}).drop("count").join(
        unsure.groupBy("doc", (F.col("start") + F.col("anchor")).alias("place")).agg(
            F.collect_list(F.struct("start", "count", "anchor")).alias("runs")).withColumnRenamed("doc", "owner"),
        (F.col("doc") == F.col("owner")) & (F.col("from") + F.col("at") == F.col("place")))
        .select("doc", "from", "bytes", F.explode("runs").alias("run"))
        .where("run.start >= from and run.start + run.count - from <= length(bytes) - " + str(length - 1))
        .select("doc", "run.*", F.expr(f"substring(bytes, cast(run.start - from as int) + 1, run.count + {length - 1})").alias("bytes")))
    last = repeated_runs(small.mapInArrow(_closer_runs(length, 1), schema))

    stretches = repeated.union(more).union(last).select(
        "doc", F.struct("start", (F.col("start") + F.col("count") + length - 1).alias("end")).alias("stretch"))
    stretches = stretches.groupBy("doc").agg(F.collect_set("stretch").alias("stretches"))
    return (travelling.join(stretches.hint("shuffle_hash"), "doc", "left").select("doc", "text", "stretches")
            .mapInArrow(_cut_out, f"doc {kind}, kept binary, n_bytes long, n_removed long, n_spans long")
            .select(F.col("doc.id").alias(id_col), "kept", "n_bytes", "n_removed", "n_spans"))
