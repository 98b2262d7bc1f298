"""Pack tokenised documents into training sequences without padding or mixing."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.rows import text_or_empty

SCHEMA = "doc {id}, start long, length long, ids binary, doc_tokens long"
#: Words whose ids a Python worker remembers from task to task.
CACHED_WORDS = 650_000
#: New words encoded at once: the tokenizer's own result takes many times the room of the ids.
ENCODED_WORDS = 4096
#: A point or comma that ends a word. It is a token of its own, so the word is the same one without it.
LAST_MARK = re.compile(r"[.,](?<=[a-zA-Z].)(?=[ \n])")


class WordIds(dict):
    """Token ids of words as little-endian 32-bit integers.

    The tokenizer drops white space and never joins characters across a blank, so the
    ids of a text are those of its blank-separated words in a row.
    """

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)

    def encode(self, texts: list[str]) -> list[bytes]:
        texts = [LAST_MARK.sub(r" \g<0>", t).replace("\n", " ").split(" ") for t in texts]
        new = [w for w in set().union(*texts) if w not in self]
        for first in range(0, len(new), ENCODED_WORDS):
            part = new[first : first + ENCODED_WORDS]
            for word, coded in zip(part, self._tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self[word] = array("I", coded.ids).tobytes()
        out = [b"".join(map(self.__getitem__, words)) for words in texts]
        if len(self) > CACHED_WORDS:
            for word in new:
                del self[word]
        return out


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def power_of_two_pieces(n: int, longest: int) -> list[int]:
    """Lengths that add up to ``n``: as many of the longest as fit, then the binary digits of the rest."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << k for k in reversed(range(longest.bit_length())) if rest >> k & 1]


def pack_by_powers_of_two(docs: DataFrame, tokenizer_path: str, end_id: int, max_length: int = 4096,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut each document's tokens into pieces of power-of-two length; each piece is a sequence.

    Sequences of one length form a bucket (``sequence_length``) that a trainer reads in
    whole batches, so nothing is padded and no sequence crosses documents. ``end_id`` closes
    each document. One row per piece: the document's id, ``start`` in the document,
    ``length``, the token ``ids`` as little-endian unsigned 32-bit integers, ``doc_tokens``,
    ``sequence_id`` and ``offset`` (0, as a piece fills its sequence).

    A null or empty text consists of the end token. Repeated rows are packed repeatedly. Other
    columns are ignored. ``max_length`` must be a power of two. ``tokenizer_path`` must be
    readable on every executor.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    end = end_id.to_bytes(4, "little")

    def pieces(batches):
        known = word_ids(tokenizer_path)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                owner, start, length, ids, total = [], [], [], [], []
                for row, coded in enumerate(known.encode(part.column(1).to_pylist())):
                    coded += end
                    at, n = 0, len(coded) // 4
                    for size in power_of_two_pieces(n, max_length):
                        owner.append(row)
                        start.append(at)
                        length.append(size)
                        ids.append(coded[4 * at : 4 * (at + size)])
                        total.append(n)
                        at += size
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(owner, pa.int32())), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                     pa.array(ids, pa.binary()), pa.array(total, pa.int64())],
                    ["doc", "start", "length", "ids", "doc_tokens"])

    source = docs.select(F.col(id_col).alias("doc"), text_or_empty(text_col).alias("text"))
    schema = SCHEMA.format(id=source.schema["doc"].dataType.simpleString())
    return source.mapInArrow(pieces, schema).select(
        F.col("doc").alias(id_col), "start", "length", "ids", "doc_tokens",
        F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
        F.col("length").alias("sequence_length"))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
